"""Physical plans stay on the JVM, partitioned and pushed down."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelhouse import catalog
from reelhouse.plans import builds
from tests.conftest import data_dir

LAZY = [
    "actor_revenue", "late_return_rate_by_store", "staff_monthly_activity", "copy_utilization",
    "never_rented_copies", "films_missing_cast_or_category", "title_search", "customer_monthly_activity",
    "revenue_by_rating", "rental_cohort_retention", "monthly_sales_by_store", "monthly_sales_by_category",
    "daily_rental_activity", "overdue_rentals", "unpaid_rentals", "payment_reconciliation",
    "customer_lifetime_value", "film_popularity", "store_stock_summary", "film_availability_by_store",
    "top_films_by_store", "rentals_by_weekday_hour", "rental_duration_by_category", "month_end_balances",
    "approx_distinct_renters_by_month", "approx_rental_duration_quantiles", "check_unique",
    "check_foreign_keys", "check_domains", "copies_out_twice", "actor_info", "customer_list", "staff_list",
    "film_list", "nicer_but_slower_film_list", "sales_by_film_category", "sales_by_store",
    "inventory_in_stock", "film_in_stock", "film_not_in_stock", "inventory_held_by_customer",
    "customer_balance", "rewards_report", "fulltext_vector", "city_country", "address_geography",
    "dim_inventory", "dim_staff", "dim_customer", "dim_films", "fact_rental", "fact_payment",
    "store_daily_cash_up", "customer_churn_risk", "inventory_rebalancing",
]

def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def has_global_window(plan: str) -> bool:
    """A window fed by a single-partition exchange (maybe through a sort) runs in one task."""
    lines = plan.split("\n")
    for i, line in enumerate(lines):
        if "Window [" in line:
            for below in lines[i + 1 : i + 4]:
                if "Exchange" in below:
                    if "SinglePartition" in below:
                        return True
                    break
    return False


def test_unpartitioned_window_pattern_is_recognised(spark):
    bad = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert has_global_window(physical(bad))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize("name", LAZY)
def test_plan_has_no_python_cartesian_or_global_window(spark, name):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = physical(getattr(catalog, name)(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert not has_global_window(plan)


def test_date_filters_reach_the_scan(spark):
    plan = physical(catalog.rewards_report(spark, data_dir("sf0.001")))
    scans = [line for line in plan.split("\n") if "payment.parquet" in line]
    assert any("PushedFilters" in s and "payment_date" in s for s in scans)


def test_scans_read_only_used_columns(spark):
    plan = physical(catalog.rentals_by_weekday_hour(spark, data_dir("sf0.001")))
    scan = next(line for line in plan.split("\n") if "rental.parquet" in line)
    assert "ReadSchema: struct<rental_date:timestamp>" in scan


def test_month_filters_prune_partitions(spark):
    target = tempfile.mkdtemp(prefix="reelhouse-prune-")
    catalog.partition_payments(spark, data_dir("sf0.001"), target=target)
    months = spark.read.parquet(f"{target}/months").where(F.col("partition") == "2022_03")
    plan = physical(months)
    assert "PartitionFilters: [isnotnull(partition" in plan
    assert builds.read_monthly_payments(spark, f"{target}/months").count() >= months.count()
