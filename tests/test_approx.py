"""Approximate jobs stay within their stated error against exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from reelhouse import catalog
from reelhouse.functions import dates
from reelhouse.sources.tables import RentalSource
from tests.conftest import data_dir


def test_distinct_renters_within_five_percent(spark):
    folder = data_dir("sf0.01")
    src = RentalSource(spark, folder)
    exact = (
        src.rental.join(src.inventory.select("inventory_id", "store_id"), "inventory_id")
        .groupBy("store_id", dates.month_start("rental_date").alias("month"))
        .agg(F.countDistinct("customer_id").alias("n"))
    )
    want = {(r.store_id, r.month): r.n for r in exact.collect()}
    got = {(r.store_id, r.month): r.renters for r in catalog.approx_distinct_renters_by_month(spark, folder).collect()}
    assert set(got) == set(want)
    for k, n in want.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_distinct_renters_of_a_large_group(spark, tmp_path):
    span = spark.range(60_000)
    when = F.timestamp_seconds(F.lit(1_646_000_000))
    span.select(
        F.col("id").alias("rental_id"), when.alias("rental_date"), F.lit(1).cast("bigint").alias("inventory_id"),
        (F.col("id") % 40_000).alias("customer_id"), when.alias("return_date"), F.lit(1).cast("bigint").alias("staff_id"),
        when.alias("last_update"),
    ).write.parquet(f"{tmp_path}/rental.parquet")
    one = spark.range(1).select(F.lit(1).cast("bigint").alias("inventory_id"), F.lit(1).cast("bigint").alias("film_id"),
                                F.lit(3).cast("bigint").alias("store_id"), when.alias("last_update"))
    one.write.parquet(f"{tmp_path}/inventory.parquet")
    (row,) = catalog.approx_distinct_renters_by_month(spark, str(tmp_path)).collect()
    assert row.store_id == 3 and abs(row.renters - 40_000) <= 0.03 * 40_000


def test_duration_quantiles_within_rank_tolerance(spark):
    folder = data_dir("sf0.01")
    src = RentalSource(spark, folder)
    cats = src.category.select("category_id", F.col("name").alias("category"))
    days = (
        src.rental.where("return_date is not null")
        .select("inventory_id", dates.elapsed_days("rental_date", "return_date").alias("days"))
        .join(src.inventory.select("inventory_id", "film_id"), "inventory_id")
        .join(src.film_category.select("film_id", "category_id"), "film_id")
        .join(cats, "category_id")
    )
    values: dict[str, list[float]] = {}
    for r in days.select("category", "days").collect():
        values.setdefault(r.category, []).append(r.days)
    got = {r.category: (r.p50, r.p90) for r in catalog.approx_rental_duration_quantiles(spark, folder).collect()}
    assert set(got) == set(values)
    for cat, vs in values.items():
        vs.sort()
        n = len(vs)
        for q, v in zip((0.5, 0.9), got[cat]):
            exact = vs[max(math.ceil(q * n) - 1, 0)]
            rank = sum(1 for x in vs if x <= v)
            assert abs(rank - q * n) <= 0.01 * n + 1 or abs(v - exact) <= 0.05 * abs(exact), (cat, q, v, exact)
