"""Hand-built edge cases: fees, stock states, thresholds, names, integrity rules."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from reelhouse import catalog
from reelhouse.sources.tables import RentalSource
from tests.builders import small_chain, ts


def naive(s: str) -> dt.datetime:
    """A UTC time as Spark returns it to Python in a UTC process."""
    return ts(s).replace(tzinfo=None)


@pytest.fixture(scope="module")
def chain(spark):
    return small_chain(spark, tempfile.mkdtemp(prefix="reelhouse-chain-"))


def _order(t):
    return tuple((v is None, v if v is not None else 0) for v in t)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_order)


def test_late_fees_sum_overdue_time_before_rounding(spark, chain):
    got = {r.customer_id: r for r in catalog.customer_balance(spark, chain).collect()}
    assert got[1].late_fees == Decimal("2.00")
    assert got[1].rent_fees == Decimal("5.98")
    assert got[1].payments == Decimal("2.99")
    assert got[1].balance == Decimal("4.99")
    assert got[2].balance == Decimal("0.99")
    assert (got[3].rent_fees, got[3].late_fees, got[3].payments, got[3].balance) == (0, 0, 0, 0)
    assert set(got) == {1, 2, 3, 4}


def test_balance_as_of_excludes_later_activity(spark, chain):
    got = {r.customer_id: r for r in catalog.customer_balance(spark, chain, as_of=ts("2022-03-05 12:00:00")).collect()}
    assert got[1].rent_fees == Decimal("2.99")
    assert got[1].payments == Decimal("2.99")
    assert got[1].late_fees == Decimal("1.00")


def test_stock_states(spark, chain):
    assert rows(catalog.inventory_in_stock(spark, chain), "inventory_id", "in_stock") == [
        (1, True), (2, True), (3, False), (4, False), (5, True)
    ]
    held = dict(rows(catalog.inventory_held_by_customer(spark, chain), "inventory_id", "customer_id"))
    assert held == {1: None, 2: None, 3: 2, 4: 2, 5: None}
    twice = catalog.copies_out_twice(spark, chain).collect()
    assert [(r.inventory_id, r.open_rentals, r.customer_ids) for r in twice] == [(3, 2, [2, 4])]
    on = {r.inventory_id for r in catalog.film_in_stock(spark, chain).collect()}
    out = {r.inventory_id for r in catalog.film_not_in_stock(spark, chain).collect()}
    assert on | out == {1, 2, 3, 4, 5} and not on & out
    assert rows(catalog.film_in_stock(spark, chain, film_id=3, store_id=3), "inventory_id") == [(5,)]


def test_rewards_thresholds_are_strict_and_checked(spark, chain):
    as_of = dt.date(2022, 7, 15)
    hit = catalog.rewards_report(spark, chain, min_purchases=1, min_amount=Decimal("4.98"), as_of=as_of)
    assert [r.customer_id for r in hit.collect()] == [2]
    miss = catalog.rewards_report(spark, chain, min_purchases=1, min_amount=Decimal("4.99"), as_of=as_of)
    assert miss.count() == 0
    with pytest.raises(ValueError):
        catalog.rewards_report(spark, chain, min_purchases=0, min_amount=Decimal("1"), as_of=as_of)
    with pytest.raises(ValueError):
        catalog.rewards_report(spark, chain, min_purchases=1, min_amount=Decimal("-1"), as_of=as_of)


def test_customer_dimension_fills_and_parses(spark, chain):
    got = {r.customer_id: r for r in catalog.dim_customer(spark, chain).collect()}
    assert (got[1].district, got[1].zip, got[1].phone) == ("No district", 123, 5550001)
    assert (got[2].zip, got[2].phone, got[2].active) == (None, None, None)
    assert (got[3].city, got[3].country, got[3].district) == (None, None, "No district")
    assert got[4].zip is None and got[4].country is None
    lst = {r.id: r for r in catalog.customer_list(spark, chain).collect()}
    assert set(lst) == {1, 2}
    assert lst[1].zip_code == "00123" and lst[1].notes == "active" and lst[2].notes == ""
    assert lst[1].name == "ANNA DAY-LEWIS"


def test_film_dimension_names_and_links(spark, chain):
    got = rows(catalog.dim_films(spark, chain), "film_id", "category", "language")
    assert got == sorted([(1, "Heist", "Velorian"), (1, "Noir", "Velorian"), (2, None, "Ostmark"),
                          (3, "Noir", "Velorian"), (3, None, "Velorian")], key=_order)
    casts = {(r.film_id, r.category): r.actor for r in catalog.dim_films(spark, chain).collect()}
    assert casts[(1, "Heist")] == ["Dun Day-Lewis", "Penelope Guiness"]
    assert casts[(2, None)] == ["UNKNOWN NAME"]
    assert casts[(3, "Noir")] == ["Penelope Guiness"]


def test_film_lists_keep_duplicate_names_and_drop_incomplete_films(spark, chain):
    fl = {(r.fid, r.category): r.actors for r in catalog.film_list(spark, chain).collect()}
    assert fl == {
        (1, "Heist"): "DUN DAY-LEWIS, DUN DAY-LEWIS, PENELOPE GUINESS",
        (1, "Noir"): "DUN DAY-LEWIS, DUN DAY-LEWIS, PENELOPE GUINESS",
        (3, "Noir"): "PENELOPE GUINESS",
    }
    nice = {(r.fid, r.category): r.actors for r in catalog.nicer_but_slower_film_list(spark, chain).collect()}
    assert nice[(1, "Heist")] == "DunDay-lewis, DunDay-lewis, PenelopeGuiness"
    missing = rows(catalog.films_missing_cast_or_category(spark, chain), "film_id", "has_cast", "has_category")
    assert missing == [(2, False, False)]


def test_actor_info_groups_titles_by_category(spark, chain):
    info = dict(rows(catalog.actor_info(spark, chain), "actor_id", "film_info"))
    assert info[1] == "Heist: AMBER DUSK, Noir: AMBER DUSK, KETTLE"
    assert info[4] is None


def test_sales_count_films_in_every_category(spark, chain):
    got = [(r.category, r.total_sales) for r in catalog.sales_by_film_category(spark, chain).collect()]
    assert got == [("Noir", Decimal("7.98")), ("Heist", Decimal("2.99"))]
    by_store = catalog.sales_by_store(spark, chain).collect()
    assert [(r.store, r.manager, r.total_sales) for r in by_store] == [("Port,South, Isles", "Cy Ash", Decimal("4.99"))]


def test_integrity_checks_find_injected_faults(spark, chain):
    dom = rows(catalog.check_domains(spark, chain), "table_name", "column_name", "rule", "n")
    assert ("film", "rating", "enum", 1) in dom and ("film", "release_year", "range", 1) in dom
    fks = rows(catalog.check_foreign_keys(spark, chain), "table_name", "constraint_name", "key", "n")
    for expected in [
        ("city", "country_id->country", "9", 1), ("address", "city_id->city", "99", 1),
        ("film_actor", "actor_id->actor", "9", 1), ("film_category", "category_id->category", "7", 1),
        ("rental", "inventory_id->inventory", "99", 1), ("payment", "rental_id->rental", "77", 1),
    ]:
        assert expected in fks
    uniq = rows(catalog.check_unique(spark, chain), "table_name", "constraint_name", "key", "n")
    assert uniq == [("payment", "payment_date,payment_id", "2022-03-05 12:00:00.000000,1", 2)]


def test_quarantine_covers_input_with_reasons(spark, chain):
    target = tempfile.mkdtemp(prefix="reelhouse-q-")
    q = rows(catalog.quarantine_invalid_rows(spark, chain, target=target), "table_name", "row_id", "reason")
    assert ("rental", 6, "returned_before_rented") in q and ("rental", 6, "missing_inventory") in q
    assert {r for t, i, r in q if t == "payment" and i == 5} == {
        "missing_rental", "missing_customer", "missing_staff", "negative_amount", "out_of_range"
    }
    clean_r = spark.read.parquet(f"{target}/clean/rental").count()
    clean_p = spark.read.parquet(f"{target}/clean/payment").count()
    bad_r = len({i for t, i, _ in q if t == "rental"})
    bad_p = len({i for t, i, _ in q if t == "payment"})
    assert clean_r + bad_r == 6 and clean_p + bad_p == 5


def test_upsert_stamps_every_applied_change(spark, chain):
    now = ts("2022-09-01 00:00:00")
    target = tempfile.mkdtemp(prefix="reelhouse-u-")
    got = {r.rental_id: r for r in catalog.upsert_rentals(spark, chain, now=now, target=target).collect()}
    assert set(got) == {1, 2, 3, 4, 5, 6, 7}
    assert got[4].return_date == naive("2022-04-06 00:00:00") and got[4].last_update == now.replace(tzinfo=None)
    assert got[2].last_update == now.replace(tzinfo=None) and got[7].last_update == now.replace(tzinfo=None)
    assert got[1].last_update == naive("2022-03-01 10:00:00")
    again = {r.rental_id: r for r in catalog.upsert_rentals(spark, chain, now=now, target=target + "2").collect()}
    assert again == got


def test_current_state_keeps_newest_version(spark, chain):
    state = {r.rental_id: r for r in catalog.fact_rental_incremental(spark, chain).collect()}
    assert state[4].return_date == naive("2022-04-06 00:00:00")
    assert state[7].film_id == 1 and state[2].return_date == naive("2022-03-13 12:00:00")
    assert len(state) == 7


def test_staff_extract_decodes_losslessly(spark, chain):
    got = {r.staff_id: r for r in catalog.parse_staff_extract(spark, chain).collect()}
    assert got[1].picture == bytes([0, 255]) and got[2].picture is None
    assert got[2].email is None and got[2].active is False
    assert got[3].email == "cy\tmail@example.test"
    assert got[1].last_update == dt.datetime(2022, 3, 8, 18, 49, 30, 185826, tzinfo=dt.timezone.utc).replace(tzinfo=None)


def test_source_lookups_skip_unknown_parents(spark, chain):
    src = RentalSource(spark, chain)
    cc = rows(catalog.city_country(spark, chain), "city_id", "city", "country")
    assert cc == [(1, "Port", "Norland"), (2, "Port", "South, Isles"), (3, "Hill", None)]
    assert src.language.count() == 2
