"""The payment fact built while payments and rentals both arrive as streams.

Either may come first.  A payment whose rental is not known yet waits until no rental in
time can match it.  Each micro-batch writes folders of its own and reads, of what earlier
ones wrote, only the dates that its rows can meet; a batch that is run again after a crash
replaces its own folders.

Under the target, `payments` and `rentals` hold a folder for each batch and outcome:
`fact`, `waiting` or `late` for payments and `known` or `late` for rentals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.dates import micros
from reelhouse.operators.versioned import written
from reelhouse.schema import table
from reelhouse.sources.folders import entries
from reelhouse.streaming.payments import AVAILABLE_NOW, finish, payment_stream

PAYMENT, RENTAL = table("payment"), table("rental")
FACT_PAYMENT = ["payment_id", "customer_id", "staff_id", "rental_id", "inventory_id", "film_id", "amount", "payment_date"]
MONTH = dt.timedelta(days=30)
CLOCK = "payment bigint, rental bigint"


def _stored(spark: SparkSession, target: str, name: str) -> DataFrame:
    """All batches of `payments` or `rentals` with their `batch` and `outcome`."""
    row = RENTAL.struct if name == "rentals" else table("payment").struct.add("inventory_id", "long").add("film_id", "long")
    return spark.read.schema(row.add("batch", "long").add("outcome", "string")).parquet(f"{target}/{name}")


def _write(rows: DataFrame, path: str, *partitions: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partitions).parquet(path)


def _later(a: int | None, b: int | None) -> int | None:
    return max((t for t in (a, b) if t is not None), default=None)


def _before(time: str, newest: int | None, behind: int) -> Column:
    """True for rows more than `behind` microseconds older than the newest one."""
    return F.lit(False) if newest is None else micros(time) < F.lit(newest - behind)


def settle_batch(batch: DataFrame, number: int, copies: DataFrame, target: str, max_gap: dt.timedelta, delay: dt.timedelta) -> None:
    """Decide on the payments of a batch and on those that wait for its rentals."""
    spark = batch.sparkSession
    gap, behind = (round(t / dt.timedelta(microseconds=1)) for t in (max_gap, delay))
    batch.persist()
    span = batch.agg(
        F.min(micros("payment_date")).alias("low"), F.max(micros("payment_date")).alias("high"), F.max(micros("rental_date")).alias("rental")
    ).first()
    clock = spark.read.schema(CLOCK).parquet(f"{target}/clock/batch={number - 1}").first() if number else None
    newest_payment, newest_rental = (clock.payment, clock.rental) if clock else (None, None)

    late = F.when(_before("rental_date", newest_rental, behind), "late").otherwise("known")
    rentals = batch.where("payment_id is null").select(*RENTAL.column_names, late.alias("outcome"))
    _write(rentals, f"{target}/rentals/batch={number}", "outcome")

    payments = batch.where("payment_id is not null").select(*PAYMENT.column_names).dropDuplicates(["payment_id"])
    waiting = None
    if number:
        earlier = _stored(spark, target, "payments").where(F.col("batch") < number)
        # Copies of a payment have its date, so no other dates are looked at.
        seen = earlier.where(_between("payment_date", span.low, span.high)).select("payment_id").distinct()
        payments = payments.join(seen, "payment_id", "left_anti")
        waiting = earlier.where((F.col("batch") == number - 1) & (F.col("outcome") == "waiting")).select(*PAYMENT.column_names)
    is_late = _before("payment_date", newest_payment, behind)
    in_time = payments.where(~is_late)
    open_payments = in_time.unionByName(waiting) if waiting else in_time

    # Payments that wait have met all earlier rentals; new ones may meet any within the gap.
    near = _between("rental_date", span.low, span.high, gap)
    known = _stored(spark, target, "rentals").where((F.col("outcome") == "known") & ((F.col("batch") == number) | ((F.col("batch") < number) & near)))
    known = known.select("rental_id", "rental_date", "inventory_id").dropDuplicates(["rental_id"])
    matches = F.abs(micros("payment_date") - micros("rental_date")) <= gap
    newest_rental = _later(newest_rental, span.rental)
    hopeless = _before("payment_date", newest_rental, behind + gap)
    settled = open_payments.join(known, "rental_id", "left").select(
        *PAYMENT.column_names, F.when(matches, F.col("inventory_id")).alias("inventory_id"),
        F.when(matches | hopeless, "fact").otherwise("waiting").alias("outcome"),
    ).join(copies.select("inventory_id", "film_id"), "inventory_id", "left")
    too_late = payments.where(is_late).withColumn("outcome", F.lit("late"))
    _write(settled.unionByName(too_late, allowMissingColumns=True), f"{target}/payments/batch={number}", "outcome")
    # Written last: a batch counts once its clock is there.
    spark.createDataFrame([(_later(newest_payment, span.high), newest_rental)], CLOCK).coalesce(1).write.mode("overwrite").parquet(f"{target}/clock/batch={number}")
    batch.unpersist()


def _between(time: str, low: int | None, high: int | None, margin: int = 0) -> Column:
    """True within a span given in microseconds; a span without an end holds nothing."""
    if low is None:
        return F.lit(False)
    return F.col(time).between(F.timestamp_micros(F.lit(low - margin)), F.timestamp_micros(F.lit(high + margin)))


def stream_payment_facts(
    spark: SparkSession,
    payments: str,
    rentals: str,
    copies: DataFrame,
    target: str,
    checkpoint: str,
    max_gap: dt.timedelta = MONTH,
    delay: dt.timedelta = MONTH,
    files_per_batch: int | None = None,
    trigger: dict = AVAILABLE_NOW,
):
    """Keep payment facts current over both streams; `copies` gives the film of each copy.

    A payment takes its copy from its rental if their dates are at most `max_gap` apart.
    A row more than `delay` older than the newest one of its stream in earlier batches is
    late: it is kept aside and has no part in the facts.  Repeated payments count once.
    """
    reader = spark.readStream.schema(RENTAL.struct)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    both = payment_stream(spark, payments, files_per_batch).unionByName(reader.parquet(rentals), allowMissingColumns=True)
    query = (
        both.writeStream.foreachBatch(lambda batch, number: settle_batch(batch, number, copies, target, max_gap, delay))
        .option("checkpointLocation", checkpoint).trigger(**trigger).start()
    )
    return finish(query, trigger)


def _last_batch(spark: SparkSession, target: str) -> int:
    batches = [int(n.removeprefix("batch=")) for n in entries(spark, f"{target}/clock") if n.startswith("batch=")]
    return max(n for n in batches if written(spark, f"{target}/clock/batch={n}"))


def payment_facts(spark: SparkSession, target: str) -> DataFrame:
    """All payments that count; those that still wait for their rental have no copy or film."""
    last, batch, outcome = _last_batch(spark, target), F.col("batch"), F.col("outcome")
    settled = (batch <= last) & (outcome == "fact") | (batch == last) & (outcome == "waiting")
    return _stored(spark, target, "payments").where(settled).select(*FACT_PAYMENT)


def late_rows(spark: SparkSession, target: str, name: str) -> DataFrame:
    """The rows of `payments` or `rentals` that came too late to count."""
    spec = RENTAL if name == "rentals" else PAYMENT
    return _stored(spark, target, name).where((F.col("batch") <= _last_batch(spark, target)) & (F.col("outcome") == "late")).select(*spec.column_names)
