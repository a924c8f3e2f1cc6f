"""SQL callers see the same answers as the DataFrame jobs; merges leave untouched data alone."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from reelhouse import catalog
from reelhouse.operators import versioned
from reelhouse.plans import builds, routines
from reelhouse.sources.tables import RentalSource
from tests.builders import small_chain


@pytest.fixture(scope="module")
def chain(spark):
    return small_chain(spark, tempfile.mkdtemp(prefix="reelhouse-sql-"))


def test_sql_functions_match_routines(spark, chain):
    names = {r.name: r.kind for r in catalog.sql_surface(spark, chain).collect()}
    assert names["film_in_stock"] == "function" and names["sales_by_store"] == "view"
    src = RentalSource(spark, chain)
    assert spark.sql("SELECT inventory_in_stock(3), inventory_in_stock(2), inventory_in_stock(-7)").first() == (False, True, True)
    assert spark.sql("SELECT inventory_held_by_customer(3)").first()[0] == 2
    on = sorted(tuple(r) for r in spark.sql("SELECT * FROM film_in_stock(3, 3)").collect())
    assert on == sorted(tuple(r) for r in routines.film_in_stock(src, 3, 3).collect())
    out = sorted(tuple(r) for r in spark.sql("SELECT * FROM film_not_in_stock(2, 1)").collect())
    assert out == sorted(tuple(r) for r in routines.film_not_in_stock(src, 2, 1).collect())
    bal = spark.sql("SELECT * FROM customer_balance(1, TIMESTAMP'2022-08-01 00:00:00')").collect()
    assert [tuple(r) for r in bal] == [(1, Decimal("5.98"), Decimal("2.00"), Decimal("2.99"), Decimal("4.99"))]
    hit = spark.sql("SELECT customer_id FROM rewards_report(1, 4.98, DATE'2022-07-15')").collect()
    assert [r.customer_id for r in hit] == [2]
    with pytest.raises(Exception):
        spark.sql("SELECT * FROM rewards_report(0, 4.98, DATE'2022-07-15')").collect()
    assert spark.sql("SELECT count(*) FROM film_list").first()[0] == catalog.film_list(spark, chain).count()


def test_one_balance_reads_one_customer(spark, chain):
    catalog.sql_surface(spark, chain)
    shown = "spark.sql.maxMetadataStringLength"
    before = spark.conf.get(shown)
    spark.conf.set(shown, "2000")
    try:
        balance = spark.sql("SELECT * FROM customer_balance(1, TIMESTAMP'2022-08-01 00:00:00')")
        plan = balance._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(shown, before)
    scans = [line for line in plan.splitlines() if "payment.parquet" in line]
    assert scans and all("EqualTo(customer_id,1)" in line for line in scans)


def _bucket_files(path):
    out = {}
    for d in sorted(os.listdir(path)):
        if d.startswith("bucket="):
            files = sorted(f for f in os.listdir(os.path.join(path, d)) if f.endswith(".parquet"))
            out[d] = [(f, os.path.getmtime(os.path.join(path, d, f))) for f in files]
    return out


def test_incremental_fact_rewrites_only_touched_buckets(spark, chain):
    src = RentalSource(spark, chain)
    target = tempfile.mkdtemp(prefix="reelhouse-inc-")
    fact = os.path.join(target, "fact_rental")
    versioned.seed(builds.versioned_facts(src.rental, src.inventory), fact, "rental_id", 2)
    before = _bucket_files(fact)
    rows = {r.rental_id: r for r in builds.fact_rental_incremental(src, target, bucket_width=2).collect()}
    after = _bucket_files(fact)
    # Rentals 4 and 7 fall in buckets 2 and 3; buckets 0 and 1 keep their files untouched.
    for untouched in ("bucket=0", "bucket=1"):
        assert after[untouched] == before[untouched]
    assert after["bucket=2"] != before["bucket=2"] and "bucket=3" in after
    assert set(rows) == {1, 2, 3, 4, 5, 6, 7}
    assert rows[4].return_date == dt.datetime(2022, 4, 6)
    # The same feed again holds nothing newer.
    builds.fact_rental_incremental(src, target, bucket_width=2)
    assert _bucket_files(fact) == after


def test_interrupted_merge_is_completed_by_the_next(spark, monkeypatch):
    target = tempfile.mkdtemp(prefix="reelhouse-merge-")
    path, staging = f"{target}/rows", f"{target}/staging"
    version = lambda *rows: spark.createDataFrame(rows, "id bigint, at bigint, v string")
    versioned.seed(version((1, 1, "a"), (2, 1, "b"), (30, 1, "c")), path, "id", 10)

    def crash(spark, attempt, path):
        # The bucket's old files are gone and the new ones not yet in place.
        for name in os.listdir(f"{path}/bucket=0"):
            os.remove(f"{path}/bucket=0/{name}")
        raise RuntimeError("executor lost")

    with monkeypatch.context() as m:
        m.setattr(versioned, "_replace_buckets", crash)
        with pytest.raises(RuntimeError):
            versioned.merge(version((1, 2, "new")), path, staging, "id", "at", 10)
    versioned.merge(version((1, 2, "new"), (2, 0, "old")), path, staging, "id", "at", 10)
    assert {tuple(r) for r in spark.read.parquet(path).select("id", "at", "v").collect()} == {(1, 2, "new"), (2, 1, "b"), (30, 1, "c")}


def test_three_decimal_threshold_is_the_same_in_sql(spark, chain):
    catalog.sql_surface(spark, chain)
    src = RentalSource(spark, chain)
    for amount in ("4.975", "4.985"):
        sql = spark.sql(f"SELECT customer_id FROM rewards_report(1, {amount}, DATE'2022-07-15')").collect()
        job = routines.rewards_report(src, 1, Decimal(amount), dt.date(2022, 7, 15)).select("customer_id").collect()
        assert sorted(sql) == sorted(job)


def test_whole_days_are_exact_for_very_large_sums(spark):
    from pyspark.sql import functions as F

    from reelhouse.functions.money import whole_days

    day = 86_400_000_000
    values = [Decimal(200_001 * day - 1), Decimal(150_000_000 * day), Decimal(0)]
    df = spark.createDataFrame([(v,) for v in values], "us decimal(30,0)")
    assert [r[0] for r in df.select(whole_days(F.col("us"))).collect()] == [200_000, 150_000_000, 0]
