"""Large shuffles get partitions for the rows they move, not those the session happens to have."""

from __future__ import annotations

import re

from reelhouse import catalog
from reelhouse.operators import partitions
from reelhouse.plans import references
from reelhouse.sources.tables import RentalSource
from tests.builders import small_chain


def dealt(df) -> set[tuple[str, int]]:
    """The first column that rows are dealt by in each shuffle, with the number of partitions."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return {(column, int(n)) for column, n in re.findall(r"hashpartitioning\((\w+)#.*?, (\d+)\)", plan)}


def test_monthly_sales_deal_payments_by_their_number(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 1)
    sales = catalog.monthly_sales_by_category(spark, small_chain(spark, scratch_dir))
    assert {("rental_id", 6), ("inventory_id", 6)} <= dealt(sales)
    assert {(r.category, str(r.month), r.payments) for r in sales.collect()} == {
        ("Heist", "2022-03-01", 1), ("Noir", "2022-03-01", 1), ("Heist", "2022-04-01", 1), ("Noir", "2022-04-01", 3),
    }


def test_key_changes_deal_rows_by_id_alone(spark, scratch_dir, monkeypatch):
    """Names of tables and columns do not travel with every reference."""
    seen, saver = set(), references._saver

    def watched(*args):
        save = saver(*args)
        return lambda rows: seen.update(column for column, _ in dealt(rows)) or save(rows)

    monkeypatch.setattr(references, "_saver", watched)
    src = RentalSource(spark, small_chain(spark, scratch_dir))
    tables = {n: src[n] for n in ("film", "inventory", "rental")}
    changes = spark.createDataFrame([("film", 1, 100), ("inventory", 1, 50)], "table_name string, old long, new long")
    deletes = spark.createDataFrame([("film", 77)], "table_name string, row_id long")
    report = references.plan_changes(tables, changes, deletes)[2]
    assert {"id", "new"} <= seen <= {"id", "new", "_id", "_gone"}
    assert {(r.parent, r.key, r.action) for r in report.collect()} == {("film", 1, "moved"), ("inventory", 1, "moved"), ("film", 77, "deleted")}


def test_deletes_deal_rows_by_their_number(spark, scratch_dir, monkeypatch):
    """6 payments, 6 rentals, 4 customers and 7 addresses get 23 partitions; the session's settings stay."""
    seen, saver, before = set(), references._saver, spark.conf.get("spark.sql.files.maxPartitionBytes")

    def watched(*args):
        save = saver(*args)
        return lambda rows: seen.update(n for _, n in dealt(rows)) or save(rows)

    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 1)
    monkeypatch.setattr(references, "_saver", watched)
    catalog.purge_closed_activity(spark, small_chain(spark, scratch_dir), target=f"{scratch_dir}/left")
    assert seen == {23}
    assert dealt(spark.range(9).selectExpr("id % 3 AS third").groupBy("third").count()) == {("third", 4)}
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before
