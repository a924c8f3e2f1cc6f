"""Stored sales per category, kept current by what each day changes.

A day's new payments add to the category of the film they pay for.  A changed rental may
move to another copy: what was paid for it is taken from the old copy and added to the
new one.  Only rentals that a new payment or change touches are read again.

Each run writes its days to a folder of its own, named after the last of them.  A reader
takes the latest folder that is complete, so a run cut short leaves the one before it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions import dates
from reelhouse.operators.dedupe import distinct_payments
from reelhouse.operators.versioned import written
from reelhouse.plans.planning import rental_states
from reelhouse.plans.reports import film_categories_named
from reelhouse.sources.folders import entries
from reelhouse.sources.tables import RentalSource

DAY = dt.timedelta(days=1)
SNAPSHOT = "day date, category string, total_sales decimal(15,2), payments bigint"


def complete_runs(spark: SparkSession, store: str) -> list[dt.date]:
    """The last days of all runs that are stored completely, in order."""
    if not written(spark, store):
        return []
    names = [n.removeprefix("through_") for n in entries(spark, store) if n.startswith("through_")]
    return [dt.date.fromisoformat(n) for n in names if written(spark, f"{store}/through_{n}")]


def _changes(src: RentalSource, since: dt.date | None, until: dt.date) -> DataFrame:
    """What payments and sales of each category change by on each day from `since` to before `until`."""
    payment, rental, updates = distinct_payments(src.payment), src.rental, src.rental_updates
    before = lambda c: F.col(c) < dates.ts_literal(dt.datetime.combine(until, dt.time()))
    if since:
        start = dates.ts_literal(dt.datetime.combine(since, dt.time()))
        new = [t.where((F.col(c) >= start) & before(c)).select("rental_id") for t, c in ((src.payment, "payment_date"), (rental, "last_update"), (updates, "last_update"))]
        touched = new[0].union(new[1]).union(new[2]).distinct()
        payment, rental, updates = (t.join(touched, "rental_id", "left_semi") for t in (payment, rental, updates))
    states = rental_states(rental, updates).select("rental_id", F.col("valid_from").alias("at"), "inventory_id")
    paid = payment.select("rental_id", F.col("payment_date").alias("at"), "amount")
    events = states.unionByName(paid, allowMissingColumns=True).where(before("at"))

    in_time = Window.partitionBy("rental_id").orderBy("at", F.col("amount").isNotNull(), "amount").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    now = F.struct(
        F.last("inventory_id", ignorenulls=True).over(in_time).alias("inventory_id"),
        F.count("amount").over(in_time).alias("payments"), F.coalesce(F.sum("amount").over(in_time), F.lit(0)).cast("decimal(15,2)").alias("amount"),
    )
    order = Window.partitionBy("rental_id").orderBy("at", F.col("amount").isNotNull(), "amount")
    moved = events.withColumn("now", now).withColumn("was", F.lag("now").over(order))
    if since:
        moved = moved.where(F.col("at") >= start)
    part = lambda side, sign: F.struct(F.col(side)["inventory_id"].alias("inventory_id"), (sign * F.col(side)["payments"]).alias("payments"), (sign * F.col(side)["amount"]).alias("amount"))
    per_copy = moved.select(F.to_date("at").alias("day"), F.inline(F.array(part("was", -1), part("now", 1)))).where("inventory_id is not null")
    per_copy = per_copy.groupBy("day", "inventory_id").agg(F.sum("payments").alias("payments"), F.sum("amount").alias("amount"))
    films = src.inventory.select("inventory_id", "film_id").join(src.film.select("film_id"), "film_id", "left_semi")
    named = per_copy.join(films, "inventory_id").groupBy("day", "film_id").agg(F.sum("payments").alias("payments"), F.sum("amount").alias("amount"))
    return named.join(film_categories_named(src), "film_id").groupBy("day", "category").agg(F.sum("payments").alias("payments"), F.sum("amount").alias("amount"))


def advance(src: RentalSource, store: str, first: dt.date, last: dt.date) -> None:
    """Store the sales of each category at the end of every day from `first` to `last`.

    Goes on from the day before `first` if it is stored, or else starts from nothing.
    """
    spark, start = src.spark, first - DAY
    known = start in complete_runs(spark, store)
    changes = _changes(src, first if known else None, last + DAY).withColumn("day", F.greatest("day", F.lit(first)))
    if known:
        stored = spark.read.schema(SNAPSHOT).parquet(f"{store}/through_{start}").where(F.col("day") == F.lit(start))
        changes = changes.unionByName(stored.select(F.lit(first).alias("day"), "category", "payments", F.col("total_sales").alias("amount")))
    changes = changes.groupBy("category", "day").agg(F.sum("payments").alias("payments"), F.sum("amount").alias("amount"))
    days = F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day")
    so_far = Window.partitionBy("category").orderBy("day")
    totals = changes.select("category").distinct().select("category", days).join(changes, ["category", "day"], "left").select(
        "day", "category", F.sum("amount").over(so_far).cast("decimal(15,2)").alias("total_sales"), F.sum("payments").over(so_far).alias("payments")
    )
    totals.where("payments > 0").coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{store}/through_{last}")


def sales_snapshot_by_day(src: RentalSource, store: str, first: dt.date, last: dt.date) -> DataFrame:
    """Bring the stored snapshots up to `last` and return those of all days from `first` on.

    A new store begins with the end of day `first`.
    """
    spark = src.spark
    if not written(spark, store):
        # Marks the store, so that its runs can be listed.
        spark.createDataFrame([], SNAPSHOT).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(store)
    runs = complete_runs(spark, store)
    if not runs:
        advance(src, store, first, first)
        runs = [first]
    if runs[-1] < last:
        advance(src, store, runs[-1] + DAY, last)
    stored = spark.read.schema(SNAPSHOT).parquet(*[f"{store}/through_{day}" for day in complete_runs(spark, store)])
    return stored.where(F.col("day").between(F.lit(first), F.lit(last))).select("day", "category", "total_sales")
