"""Alerts for copies that are due and not returned, raised while rental changes stream in.

The clock is the latest ``last_update`` seen.  Between micro-batches the stream keeps the
open versions that hold and are not yet due, in two folders that take turns.  Alerts are
written in a folder for each micro-batch, so one that is run again after a crash finds
what it started from and replaces its own alerts: none is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions import dates
from reelhouse.operators.versioned import written
from reelhouse.schema import table
from reelhouse.sources.tables import RentalSource
from reelhouse.streaming.payments import AVAILABLE_NOW, finish

# The versions that hold, are open and may fall due; times are microseconds since 1970.
HELD = "rental_id bigint, inventory_id bigint, customer_id bigint, due bigint, at bigint"
ALERTS = "rental_id bigint, inventory_id bigint, customer_id bigint, due_date timestamp, raised_at timestamp"


def rental_periods(src: RentalSource) -> DataFrame:
    """For how many days each copy of a known film is rented out."""
    return src.inventory.select("inventory_id", "film_id").join(
        src.film.select("film_id", "rental_duration"), "film_id"
    ).select("inventory_id", "rental_duration")


def follow(held: DataFrame, versions: DataFrame, clock: int | None) -> DataFrame:
    """What becomes of each rental as its new versions arrive and the clock moves on.

    One row per rental that is overdue, with `raised`, the first such moment, or that is
    open and may fall due, with `raised` null.  `held` are the open versions of before.
    """
    in_time = Window.partitionBy("rental_id").orderBy("at", "inventory_id", "customer_id", "due")
    after = F.lead("at").over(in_time)
    raised = F.greatest("due", "at")
    overdue = F.when(F.col("after").isNull(), raised <= F.lit(clock).cast("bigint")).otherwise(raised < F.col("after"))
    version = F.struct(raised.alias("raised"), "inventory_id", "customer_id", "due", "at")
    followed = held.unionByName(versions).withColumn("after", after).where("due is not null").groupBy("rental_id").agg(
        F.min(F.when(overdue, version)).alias("alert"), F.max(F.when(F.col("after").isNull(), version)).alias("last")
    )
    kept = F.coalesce("alert", "last")
    return followed.where(kept.isNotNull()).select(
        "rental_id", *[kept[c].alias(c) for c in ("inventory_id", "customer_id", "due", "at")], F.col("alert.raised").alias("raised")
    )


def versions_of(changes: DataFrame, periods: DataFrame) -> DataFrame:
    """Rental versions with the time at which they fall due, null for those that never do.

    Versions that are returned or without a known rental period never fall due, but end the
    one before them.
    """
    due = dates.micros("rental_date") + F.col("rental_duration").cast("long") * F.lit(dates.MICROS_PER_DAY)
    return changes.join(periods, "inventory_id", "left").select(
        "rental_id", "inventory_id", "customer_id", F.when(F.col("return_date").isNull(), due).alias("due"), dates.micros("last_update").alias("at")
    )


def raise_overdue_alerts(
    spark: SparkSession,
    source: str,
    periods: DataFrame,
    target: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    trigger: dict = AVAILABLE_NOW,
):
    """Write an alert to `target` for each rental, once, when the clock reaches its due date.

    Rental versions must arrive in order of ``last_update``, those of one moment together,
    and one for each rental and moment.
    """
    target = target.rstrip("/")
    held_after = lambda batch_id: f"{target}__held/{batch_id % 2}"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        clock = batch.agg(F.max(dates.micros("last_update"))).first()[0]
        held = session.read.schema(HELD).parquet(held_after(batch_id - 1)) if batch_id else session.createDataFrame([], HELD)
        # A batch that is run again must not see the alerts of its first run.
        before = session.read.schema(f"{ALERTS}, batch bigint").parquet(target).where(F.col("batch") < batch_id)
        before = before.select(F.col("rental_id").alias("_alerted"))
        now = follow(held, versions_of(batch, periods), clock)
        now = now.join(before, F.col("rental_id").eqNullSafe(F.col("_alerted")), "left_anti").persist()
        alerts = now.where("raised is not null").select(
            "rental_id", "inventory_id", "customer_id",
            F.timestamp_micros("due").alias("due_date"), F.timestamp_micros("raised").alias("raised_at"),
        )
        alerts.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")
        now.where("raised is null").drop("raised").write.mode("overwrite").parquet(held_after(batch_id))
        now.unpersist()

    if not written(spark, f"{target}/batch=-1"):
        spark.createDataFrame([], ALERTS).write.mode("overwrite").parquet(f"{target}/batch=-1")
    reader = spark.readStream.schema(table("rental").struct)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (
        reader.parquet(source).writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger).start()
    )
    return finish(query, trigger)


def read_alerts(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(ALERTS).parquet(target).drop("batch")
