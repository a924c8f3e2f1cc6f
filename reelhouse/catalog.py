"""Named jobs over a folder of source tables.

Each function takes a Spark session and the folder holding the source tables
(``rental.parquet``, ``extract_lines.parquet`` ...) and returns the job's result
as a DataFrame.  Parameters a job needs (an as-of time, thresholds, a page)
are keyword arguments with documented defaults.  Jobs that write datasets
write into a fresh folder under the session's checkpoint directory unless a
target is given.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import session
from reelhouse.plans import analytics, builds, inserts, maintenance, phrases, planning, profile, quality, recommendations, references, reports, routines, snapshots, warehouse
from reelhouse.plans import sql_surface as sql_views
from reelhouse.sources import extracts
from reelhouse.sources.tables import RentalSource
from reelhouse.streaming import overdue, payment_facts
from reelhouse.streaming import payments as payment_streams
from reelhouse.streaming import rentals as rental_streams

UTC = dt.timezone.utc
# The first instant after the recorded activity; the default "as of" time.
AS_OF = dt.datetime(2022, 8, 1, tzinfo=UTC)
# Fixed clock for maintenance jobs, so reruns give the same rows.
NOW = dt.datetime(2022, 8, 1, tzinfo=UTC)
# Rows that closed before this day are purged.
PURGE_BEFORE = dt.date(2022, 7, 1)
# Rows that came in from this time on are new.
INSERT_FROM = dt.datetime(2022, 7, 1, tzinfo=UTC)
# Forecasts and offers learn from what happened before this time.
LEARN_UNTIL = dt.datetime(2022, 7, 1, tzinfo=UTC)
# Days at whose ends the sales snapshot is kept.
SNAPSHOT_DAYS = (dt.date(2022, 7, 1), dt.date(2022, 7, 31))
# Rewards report defaults: April 2022, more than 7 payments totalling more than 20.00.
REWARDS_AS_OF = dt.date(2022, 7, 15)
REWARDS_MIN_PURCHASES = 7
REWARDS_MIN_AMOUNT = Decimal("20.00")
# Customer list page defaults.
PAGE_OFFSET = 20
PAGE_SIZE = 25
# Title search default words.
SEARCH_WORDS = ("bramble", "the", "Velvet")


def _src(spark: SparkSession, source_dir: str) -> RentalSource:
    return session_ready(RentalSource(spark, source_dir))


def session_ready(src: RentalSource) -> RentalSource:
    session.prepare(src.spark)
    return src


def _target(spark: SparkSession, job: str, target: str | None) -> str:
    return target or session.work_dir(spark, job)


# ------------------------------------------------------------ warehouse

def city_country(spark, source_dir):
    return warehouse.city_country(_src(spark, source_dir))


def address_geography(spark, source_dir):
    return warehouse.address_geography(_src(spark, source_dir))


def dim_dates(spark, source_dir):
    return warehouse.dim_dates(_src(spark, source_dir).spark)


def dim_inventory(spark, source_dir):
    return warehouse.dim_inventory(_src(spark, source_dir))


def dim_staff(spark, source_dir):
    return warehouse.dim_staff(_src(spark, source_dir))


def dim_customer(spark, source_dir):
    return warehouse.dim_customer(_src(spark, source_dir))


def dim_films(spark, source_dir):
    return warehouse.dim_films(_src(spark, source_dir))


def fact_rental(spark, source_dir):
    return warehouse.fact_rental(_src(spark, source_dir))


def fact_payment(spark, source_dir):
    return warehouse.fact_payment(_src(spark, source_dir))


def build_warehouse(spark, source_dir, target=None, fmt="csv"):
    return builds.build_warehouse(_src(spark, source_dir), _target(spark, "build_warehouse", target), fmt)


# -------------------------------------------------------------- reports

def actor_info(spark, source_dir):
    return reports.actor_info(_src(spark, source_dir))


def customer_list(spark, source_dir):
    return reports.customer_list(_src(spark, source_dir))


def customer_list_page(spark, source_dir, offset=PAGE_OFFSET, size=PAGE_SIZE):
    return reports.customer_list_page(_src(spark, source_dir), offset, size)


def staff_list(spark, source_dir):
    return reports.staff_list(_src(spark, source_dir))


def film_list(spark, source_dir):
    return reports.film_list(_src(spark, source_dir))


def nicer_but_slower_film_list(spark, source_dir):
    return reports.nicer_but_slower_film_list(_src(spark, source_dir))


def sales_by_film_category(spark, source_dir):
    return reports.sales_by_film_category(_src(spark, source_dir))


def sales_by_store(spark, source_dir):
    return reports.sales_by_store(_src(spark, source_dir))


def refresh_rental_by_category(spark, source_dir, snapshot=None):
    path = snapshot or f"{session.work_dir(spark, 'rental_by_category')}/snapshot"
    return builds.refresh_rental_by_category(_src(spark, source_dir), path)


# ------------------------------------------------------------- routines

def inventory_in_stock(spark, source_dir, inventory_id=None):
    return routines.inventory_in_stock(_src(spark, source_dir), inventory_id)


def film_in_stock(spark, source_dir, film_id=None, store_id=None):
    return routines.film_in_stock(_src(spark, source_dir), film_id, store_id)


def film_not_in_stock(spark, source_dir, film_id=None, store_id=None):
    return routines.film_not_in_stock(_src(spark, source_dir), film_id, store_id)


def inventory_held_by_customer(spark, source_dir, inventory_id=None):
    return routines.inventory_held_by_customer(_src(spark, source_dir), inventory_id)


def customer_balance(spark, source_dir, as_of=AS_OF, customer_id=None):
    return routines.customer_balance(_src(spark, source_dir), as_of, customer_id)


def month_end_balances(spark, source_dir):
    return routines.month_end_balances(_src(spark, source_dir))


def customer_monthly_activity(spark, source_dir):
    return routines.customer_monthly_activity(_src(spark, source_dir))


def rewards_report(
    spark, source_dir, min_purchases=REWARDS_MIN_PURCHASES, min_amount=REWARDS_MIN_AMOUNT, as_of=REWARDS_AS_OF
):
    return routines.rewards_report(_src(spark, source_dir), min_purchases, min_amount, as_of)


def sql_surface(spark, source_dir):
    return sql_views.register(_src(spark, source_dir))


# ------------------------------------------------------------ analytics

def actor_revenue(spark, source_dir):
    return analytics.actor_revenue(_src(spark, source_dir))


def late_return_rate_by_store(spark, source_dir):
    return analytics.late_return_rate_by_store(_src(spark, source_dir))


def staff_monthly_activity(spark, source_dir):
    return analytics.staff_monthly_activity(_src(spark, source_dir))


def copy_utilization(spark, source_dir):
    return analytics.copy_utilization(_src(spark, source_dir))


def never_rented_copies(spark, source_dir):
    return analytics.never_rented_copies(_src(spark, source_dir))


def films_missing_cast_or_category(spark, source_dir):
    return analytics.films_missing_cast_or_category(_src(spark, source_dir))


def title_search(spark, source_dir, terms=SEARCH_WORDS):
    return analytics.title_search(_src(spark, source_dir), list(terms))


def phrase_search(spark, source_dir, phrases_asked=None, index=None):
    """The films' titles are the phrases unless others are asked for."""
    return phrases.phrase_search(_src(spark, source_dir), _target(spark, "phrase_search", index), phrases_asked)


def fulltext_vector(spark, source_dir):
    return analytics.fulltext_vector(_src(spark, source_dir))


def revenue_by_rating(spark, source_dir):
    return analytics.revenue_by_rating(_src(spark, source_dir))


def rental_cohort_retention(spark, source_dir):
    return analytics.rental_cohort_retention(_src(spark, source_dir))


def monthly_sales_by_store(spark, source_dir):
    return analytics.monthly_sales_by_store(_src(spark, source_dir))


def monthly_sales_by_category(spark, source_dir):
    return analytics.monthly_sales_by_category(_src(spark, source_dir))


def daily_rental_activity(spark, source_dir):
    return analytics.daily_rental_activity(_src(spark, source_dir))


def overdue_rentals(spark, source_dir, as_of=AS_OF):
    return analytics.overdue_rentals(_src(spark, source_dir), as_of)


def unpaid_rentals(spark, source_dir):
    return analytics.unpaid_rentals(_src(spark, source_dir))


def payment_reconciliation(spark, source_dir):
    return analytics.payment_reconciliation(_src(spark, source_dir))


def customer_lifetime_value(spark, source_dir):
    return analytics.customer_lifetime_value(_src(spark, source_dir))


def film_popularity(spark, source_dir):
    return analytics.film_popularity(_src(spark, source_dir))


def store_stock_summary(spark, source_dir):
    return analytics.store_stock_summary(_src(spark, source_dir))


def film_availability_by_store(spark, source_dir):
    return analytics.film_availability_by_store(_src(spark, source_dir))


def top_films_by_store(spark, source_dir, k=10):
    return analytics.top_films_by_store(_src(spark, source_dir), k)


def rentals_by_weekday_hour(spark, source_dir):
    return analytics.rentals_by_weekday_hour(_src(spark, source_dir))


def rental_duration_by_category(spark, source_dir):
    return analytics.rental_duration_by_category(_src(spark, source_dir))


def approx_rental_duration_quantiles(spark, source_dir):
    return analytics.approx_rental_duration_quantiles(_src(spark, source_dir))


def approx_distinct_renters_by_month(spark, source_dir):
    return analytics.approx_distinct_renters_by_month(_src(spark, source_dir))


def copies_out_twice(spark, source_dir):
    return analytics.copies_out_twice(_src(spark, source_dir))


# -------------------------------------------------------------- quality

def check_unique(spark, source_dir):
    return quality.check_unique(_src(spark, source_dir))


def check_foreign_keys(spark, source_dir):
    return quality.check_foreign_keys(_src(spark, source_dir))


def check_domains(spark, source_dir):
    return quality.check_domains(_src(spark, source_dir))


def quarantine_invalid_rows(spark, source_dir, target=None):
    return quality.quarantine_invalid_rows(_src(spark, source_dir), _target(spark, "quarantine", target))


# ---------------------------------------------------------- maintenance

def upsert_rentals(spark, source_dir, now=NOW, target=None):
    path = f"{_target(spark, 'upsert_rentals', target)}/rental"
    return builds.write_upserted_rentals(_src(spark, source_dir), path, now)


def purge_closed_activity(spark, source_dir, cutoff=PURGE_BEFORE, target=None):
    return references.purge_closed_activity(_src(spark, source_dir), _target(spark, "purge_closed_activity", target), cutoff)


def insert_new_rows(spark, source_dir, cutoff=INSERT_FROM, target=None):
    return inserts.insert_new_rows(_src(spark, source_dir), _target(spark, "insert_new_rows", target), cutoff)


def dedupe_payments(spark, source_dir, target=None):
    path = f"{_target(spark, 'dedupe_payments', target)}/payment"
    return builds.dedupe_payments(_src(spark, source_dir), path)


def fact_rental_incremental(spark, source_dir, target=None):
    return builds.fact_rental_incremental(_src(spark, source_dir), _target(spark, "fact_rental_incremental", target))


# ------------------------------------------------------------ extracts

def parse_staff_extract(spark, source_dir):
    return extracts.parse_staff_extract(_src(spark, source_dir).extract_lines)


def load_extracts(spark, source_dir, target=None):
    return builds.load_extracts(_src(spark, source_dir), _target(spark, "load_extracts", target))


def export_extracts(spark, source_dir, target=None):
    return builds.export_extracts(_src(spark, source_dir), _target(spark, "export_extracts", target))


def partition_payments(spark, source_dir, target=None):
    return builds.partition_payments(_src(spark, source_dir), _target(spark, "partition_payments", target))


# ------------------------------------------------------------ streaming

def _stream_source(source_dir: str, name: str) -> str:
    """A glob over the dataset, which the file stream source accepts for files and folders."""
    return f"{source_dir.rstrip('/')}/{name}.parque[t]"


def stream_payments_by_month(spark, source_dir, target=None, checkpoint=None, files_per_batch=None):
    src = _src(spark, source_dir)
    base = _target(spark, "stream_payments_by_month", target)
    payment_streams.ingest_payments_by_month(
        src.spark, _stream_source(source_dir, "payment"), base, checkpoint or f"{base}/_checkpoint", files_per_batch
    )
    return payment_streams.monthly_partition_counts(src.spark, base)


def stream_sales_by_store(spark, source_dir, target=None, checkpoint=None, files_per_batch=None):
    src = _src(spark, source_dir)
    base = _target(spark, "stream_sales_by_store", target)
    copy_store = src.rental.select("rental_id", "inventory_id").join(
        src.inventory.select("inventory_id", "store_id"), "inventory_id", "inner"
    ).select("rental_id", "store_id")
    # Written once, so that micro-batches do not repeat the join behind it.
    lookup = f"{_target(spark, 'stream_sales_by_store', None)}/copy_store"
    copy_store.write.parquet(lookup)
    copy_store = spark.read.parquet(lookup)
    payment_streams.running_sales_by_store(
        src.spark, _stream_source(source_dir, "payment"), copy_store, f"{base}/totals",
        checkpoint or f"{base}/_checkpoint", files_per_batch,
    )
    return src.spark.read.parquet(f"{base}/totals")


def stream_rental_updates(spark, source_dir, target=None, checkpoint=None, files_per_batch=None):
    src = _src(spark, source_dir)
    base = _target(spark, "stream_rental_updates", target)
    state = f"{base}/rental"
    rental_streams.write_state(src.rental, state)
    rental_streams.apply_rental_updates(
        src.spark, _stream_source(source_dir, "rental_updates"), state,
        checkpoint or f"{base}/_checkpoint", files_per_batch=files_per_batch,
    )
    return rental_streams.read_state(src.spark, state)


def stream_fact_payment(
    spark, source_dir, target=None, checkpoint=None, files_per_batch=None, max_gap=payment_facts.MONTH, delay=payment_facts.MONTH
):
    src = _src(spark, source_dir)
    base = _target(spark, "stream_fact_payment", target)
    payment_facts.stream_payment_facts(
        spark, _stream_source(source_dir, "payment"), _stream_source(source_dir, "rental"), src.inventory, base,
        checkpoint or f"{base}/_checkpoint", max_gap, delay, files_per_batch,
    )
    return payment_facts.payment_facts(spark, base)


def stream_overdue_alerts(spark, source_dir, changes, target=None, checkpoint=None, files_per_batch=None):
    """``changes`` names the files of rental versions, which arrive in order of ``last_update``."""
    src = _src(spark, source_dir)
    base = _target(spark, "stream_overdue_alerts", target)
    # Written once, so that micro-batches do not repeat the join behind it.
    lookup = f"{_target(spark, 'stream_overdue_alerts', None)}/periods"
    overdue.rental_periods(src).write.parquet(lookup)
    overdue.raise_overdue_alerts(
        spark, changes, spark.read.parquet(lookup), f"{base}/alerts", checkpoint or f"{base}/_checkpoint", files_per_batch
    )
    return overdue.read_alerts(spark, f"{base}/alerts")


# -------------------------------------------- jobs over derived stand-ins

def apply_defaults_to(spark, rows: DataFrame, now=NOW) -> DataFrame:
    """Fill omitted film columns of ``rows`` with the film table's defaults."""
    return maintenance.apply_defaults(rows, "film", now)


def assign_rental_ids(new_rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Dense new rental ids after the current maximum, in the table's insertion order."""
    order = [
        F.asc("rental_date"), F.asc("inventory_id"), F.asc("customer_id"), F.asc("staff_id"),
        F.asc("last_update"), F.asc_nulls_first("return_date"),
    ]
    cols = ["rental_id", "rental_date", "inventory_id", "customer_id", "return_date", "staff_id", "last_update"]
    return maintenance.assign_surrogate_keys(new_rows, existing, "rental_id", order).select(*cols)


def store_daily_cash_up(spark, source_dir):
    return analytics.store_daily_cash_up(_src(spark, source_dir))


def customer_churn_risk(spark, source_dir):
    return analytics.customer_churn_risk(_src(spark, source_dir))


def inventory_rebalancing(spark, source_dir):
    return analytics.inventory_rebalancing(_src(spark, source_dir))


def rental_history(spark, source_dir):
    return planning.rental_history(_src(spark, source_dir))


def film_stockouts(spark, source_dir):
    return planning.film_stockouts(_src(spark, source_dir))


def sales_snapshot_by_day(spark, source_dir, first=SNAPSHOT_DAYS[0], last=SNAPSHOT_DAYS[1], store=None):
    path = store or f"{session.work_dir(spark, 'sales_snapshot_by_day')}/snapshots"
    return snapshots.sales_snapshot_by_day(_src(spark, source_dir), path, first, last)


def payment_facts_as_paid(spark, source_dir):
    return planning.payment_facts_as_paid(_src(spark, source_dir))


def copy_transfers(spark, source_dir):
    return planning.copy_transfers(_src(spark, source_dir))


def rental_forecast(spark, source_dir, as_of=LEARN_UNTIL.date(), days=28):
    return planning.rental_forecast(_src(spark, source_dir), as_of, days)


def film_recommendations(spark, source_dir, as_of=LEARN_UNTIL, k=10):
    return recommendations.film_recommendations(_src(spark, source_dir), as_of, k)


def profile_tables(spark, folder):
    """Here the folder may hold any Parquet tables."""
    return profile.profile_tables(session.prepare(spark), folder)


def category_affinity(spark, source_dir):
    return planning.category_affinity(_src(spark, source_dir))


def warehouse_from_extracts(spark, extract_folder, target=None):
    """Here the folder holds extracts, as ``export_extracts`` writes them."""
    return builds.warehouse_from_extracts(session.prepare(spark), extract_folder, _target(spark, "warehouse_from_extracts", target))
