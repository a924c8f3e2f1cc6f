"""Inserts of new rentals and payments against a row-by-row simulation."""

from __future__ import annotations

import pytest

from reelhouse import catalog
from reelhouse.sources.tables import RentalSource
from tests.builders import small_chain, ts, write_table
from tests.conftest import data_dir


def simulate(src, cutoff):
    """Try every new row in turn, as a database would."""
    known = {name: {r[0] for r in getattr(src, name).collect()} for name in ("inventory", "renter", "staff")}
    rentals = sorted(src.rental.collect(), key=lambda r: r.rental_id)
    key = lambda r: (r.rental_date, r.inventory_id, r.customer_id)
    kept = {r.rental_id: r for r in rentals if r.last_update < cutoff}
    keys, refused = {key(r) for r in kept.values()}, set()

    def attempt(name, row_id, broken):
        reasons = {(name, row_id, reason) for reason, is_broken in broken.items() if is_broken}
        refused.update(reasons)
        return not reasons

    for r in rentals:
        if r.last_update >= cutoff and attempt("rental", r.rental_id, {
            "missing_inventory": r.inventory_id not in known["inventory"], "missing_customer": r.customer_id not in known["renter"],
            "missing_staff": r.staff_id not in known["staff"], "repeated": key(r) in keys,
        }):
            kept[r.rental_id] = r
            keys.add(key(r))
    payments = src.payment.collect()
    paid = [p for p in payments if p.payment_date < cutoff]
    for p in {p for p in payments if p.payment_date >= cutoff}:
        if attempt("payment", p.payment_id, {
            "missing_customer": p.customer_id not in known["renter"], "missing_staff": p.staff_id not in known["staff"],
            "missing_rental": p.rental_id not in kept,
        }):
            paid.append(p)
    return refused, list(kept.values()), paid


def compare(spark, folder, target, cutoff):
    refused, rentals, payments = simulate(RentalSource(spark, folder), cutoff.replace(tzinfo=None))
    for _ in range(2):  # A second run changes nothing.
        rows = [tuple(r) for r in catalog.insert_new_rows(spark, folder, cutoff, target).collect()]
        assert sorted(rows) == sorted(refused)
        for name, want in (("rental", rentals), ("payment", payments)):
            got = spark.read.parquet(f"{target}/{name}").drop("load").collect()
            assert sorted(map(repr, got)) == sorted(map(repr, want))
            side = spark.read.parquet(f"{target}/refused/{name}")
            assert {r[0] for r in side.select(f"{name}_id").collect()} == {i for t, i, _ in refused if t == name}
    return refused


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_inserts_equal_a_row_by_row_simulation(spark, scale, scratch_dir):
    assert compare(spark, data_dir(scale), scratch_dir, catalog.INSERT_FROM)


def test_refused_rentals_repeat_nothing(spark, tmp_path, scratch_dir):
    folder = small_chain(spark, str(tmp_path))
    old, new, day = ts("2022-05-01 00:00:00"), ts("2022-07-02 00:00:00"), ts("2022-06-30 00:00:00")
    write_table(spark, folder, "rental", [
        (1, day, 1, 1, None, 1, old), (2, day, 1, 1, None, 1, new),
        # The first names unknown staff, so the second is inserted and the others repeat it.
        (3, day, 2, 1, None, 99, new), (4, day, 2, 1, None, 1, new), (5, day, 2, 1, None, 1, new), (6, day, 2, 1, None, 99, new),
    ])
    refused = compare(spark, folder, scratch_dir, catalog.INSERT_FROM)
    assert {r for r in refused if r[0] == "rental"} == {
        ("rental", 2, "repeated"), ("rental", 3, "missing_staff"), ("rental", 5, "repeated"),
        ("rental", 6, "missing_staff"), ("rental", 6, "repeated"),
    }


def test_nothing_new(spark, tmp_path, scratch_dir):
    folder = small_chain(spark, str(tmp_path))
    assert compare(spark, folder, scratch_dir, ts("2030-01-01 00:00:00")) == set()
