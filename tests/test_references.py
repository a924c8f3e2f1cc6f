"""Deletes and key changes across tables against row-by-row simulations."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from reelhouse import catalog
from reelhouse.plans.references import plan_changes, plan_deletes, with_changes, without_deleted
from reelhouse.sources.tables import RentalSource
from tests.builders import small_chain
from tests.conftest import data_dir

LINKS = {
    "payment": (("rental_id", "rental"), ("customer_id", "renter")), "rental": (("customer_id", "renter"),),
    "renter": (("address_id", "address"),), "store": (("address_id", "address"),), "staff": (("address_id", "address"),),
}
IDS = {"payment": "payment_id", "rental": "rental_id", "renter": "customer_id", "address": "address_id", "store": "store_id", "staff": "staff_id"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_purge_equals_removing_rows_one_by_one(spark, scale):
    folder, target, day = data_dir(scale), tempfile.mkdtemp(prefix="reelhouse-purge-"), dt.date(2022, 7, 1)
    src = RentalSource(spark, folder)
    rows = {t: {r[i]: r for r in src[t].collect()} for t, i in IDS.items()}
    start = dt.datetime(2022, 7, 1)
    asked = {("payment", i) for i, r in rows["payment"].items() if r.payment_date < start}
    asked |= {("rental", i) for i, r in rows["rental"].items() if r.return_date and r.return_date < start}
    old = {i: r for i, r in rows["renter"].items() if r.create_date < day}
    asked |= {("renter", i) for i in old} | {("address", r.address_id) for r in old.values() if r.address_id in rows["address"]}
    gone, before = set(asked), None
    while before != gone:
        before = gone
        held = {}
        for t, links in LINKS.items():
            for i, r in rows[t].items():
                if (t, i) not in gone:
                    for column, parent in links:
                        held.setdefault((parent, r[column]), set()).add(t)
        gone = gone - held.keys()
    got = catalog.purge_closed_activity(spark, folder, day, target).collect()
    assert {(r.table_name, r.row_id): (r.deleted, r.blocked_by) for r in got} == {a: (a in gone, sorted(held.get(a, ()))) for a in asked}
    assert len(got) == len(asked) and 0 < len(gone) < len(asked)
    for t in ("payment", "rental", "renter", "address"):
        left = spark.read.parquet(f"{target}/{t}")
        assert left.columns == src[t].columns
        assert {r[IDS[t]] for r in left.collect()} == {i for i in rows[t] if (t, i) not in gone}


def test_rows_in_a_circle_go_together(spark, scratch_dir):
    """Staff 3 runs store 3 and works there; staff 1 does the same in store 1, where a customer is registered."""
    src = RentalSource(spark, small_chain(spark, scratch_dir))
    tables = {n: src[n] for n in ("store", "staff", "renter")}
    tables["renter"] = tables["renter"].where("store_id = 1")
    asked = spark.createDataFrame([("store", 3), ("staff", 3), ("store", 1), ("staff", 1), ("store", 77)], "table_name string, row_id long")
    plan = plan_deletes(tables, asked)
    assert {(r.table_name, r.row_id): (r.deleted, r.blocked_by) for r in plan.collect()} == {
        ("store", 3): (True, []), ("staff", 3): (True, []), ("store", 77): (True, []),
        ("store", 1): (False, ["renter", "staff"]), ("staff", 1): (False, ["store"]),
    }
    assert sorted(r.store_id for r in without_deleted(tables, plan)["store"].collect()) == [1, 2]
    with pytest.raises(ValueError, match="film_actor"):
        plan_deletes(tables, asked.withColumn("table_name", F.lit("film_actor")))


def test_keys_change_with_all_that_refers_to_them(spark, scratch_dir):
    src = RentalSource(spark, small_chain(spark, scratch_dir))
    tables = {n: src[n] for n in ("film", "actor", "film_actor", "inventory", "renter", "payment", "rental")}
    changes = spark.createDataFrame([
        ("film", 1, 100), ("film", 2, 3),  # 3 is taken
        ("actor", 1, 50), ("actor", 2, 50), ("actor", 3, 60), ("actor", 4, 70), ("actor", 99, 98),  # two want 50; 4 is deleted; 99 is not there
        ("renter", 1, 10), ("renter", 3, 30), ("renter", 4, 40), ("renter", 4, 41),  # payments hold on to 1; 4 cannot have two keys
    ], "table_name string, old long, new long")
    deletes = spark.createDataFrame([("actor", 4), ("film", 1)], "table_name string, row_id long")
    plan, applied, report = plan_changes(tables, changes, deletes)
    new = with_changes(tables, plan, applied)
    ids = lambda t, c: sorted(r[c] for r in new[t].collect())
    assert ids("film", "film_id") == [2, 3, 100] and ids("inventory", "film_id") == [2, 3, 3, 100, 100]
    assert ids("actor", "actor_id") == [1, 2, 60]
    assert sorted((r.actor_id, r.film_id) for r in new["film_actor"].collect()) == [(1, 3), (1, 100), (2, 100), (9, 3), (60, 100)]
    assert ids("renter", "customer_id") == [1, 2, 4, 30] and ids("payment", "customer_id") == [1, 1, 1, 2, 2, 9]
    rows = {tuple(r) for r in report.collect()}
    assert {r[:4] for r in rows if r[3] != "moved"} == {
        ("actor", 4, None, "deleted"), ("film", 1, None, "delete_refused"), ("film", 2, 3, "update_refused"),
        ("actor", 1, 50, "update_refused"), ("actor", 2, 50, "update_refused"), ("renter", 1, 10, "update_refused"),
        ("renter", 4, 40, "update_refused"), ("renter", 4, 41, "update_refused"),
    }
    assert {r for r in rows if r[3] == "moved"} == {
        ("film", 1, 100, "moved", "film", "film_id", 1), ("film", 1, 100, "moved", "inventory", "film_id", 2), ("film", 1, 100, "moved", "film_actor", "film_id", 3),
        ("actor", 3, 60, "moved", "actor", "actor_id", 1), ("actor", 3, 60, "moved", "film_actor", "actor_id", 1), ("renter", 3, 30, "moved", "renter", "customer_id", 1),
    }
