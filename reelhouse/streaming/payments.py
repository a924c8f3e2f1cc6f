"""Payment streams: monthly partition ingest and running sales per store.

Both read payment files as a stream and count each payment_id once across
micro-batches and restarts: the de-duplication state lives in the query's
checkpoint (RocksDB state store when configured), partitioned by payment_id,
so it spreads over the cluster instead of growing on one node.  Micro-batch
outputs are written idempotently, keyed by batch id, so a batch replayed after
a failure replaces its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.schema import table
from reelhouse.sources import writers


def payment_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(table("payment").struct)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


# Default trigger: consume what is there now, then stop (a scheduled run).
AVAILABLE_NOW = {"availableNow": True}


def finish(query, trigger: dict):
    """Block until an available-now run ends (raising its failure); leave continuous runs going."""
    if trigger.get("availableNow"):
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def ingest_payments_by_month(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    trigger: dict = AVAILABLE_NOW,
):
    """Stream payments into UTC month partitions and a rejected side table.

    With the default available-now trigger it runs until the files present
    at start are consumed; calling it again with the same checkpoint resumes
    where it stopped without writing any payment twice.  Any other trigger
    (such as ``{"processingTime": "1 minute"}``) starts a continuous run and
    returns the running query.
    """
    target = target.rstrip("/")
    stream = payment_stream(spark, source, files_per_batch).dropDuplicates(["payment_id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("batch", F.lit(batch_id))
        writers.write_monthly_partitions(
            tagged, "payment_date", f"{target}/months", f"{target}/rejected", extra_partition="batch"
        )

    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
    return finish(query, trigger)


def monthly_partition_counts(spark: SparkSession, target: str) -> DataFrame:
    target = target.rstrip("/")
    return writers.partition_counts(spark, f"{target}/months", f"{target}/rejected")


def running_sales_by_store(
    spark: SparkSession,
    source: str,
    copy_store: DataFrame,
    target: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    trigger: dict = AVAILABLE_NOW,
):
    """Keep per-store payment totals current over the payment stream.

    ``copy_store`` is the static (rental_id, store_id) lookup.  The totals are
    streaming aggregation state; each micro-batch rewrites the small result
    table (one row per store) in full.
    """
    stream = payment_stream(spark, source, files_per_batch).dropDuplicates(["payment_id"])
    totals = (
        stream.join(copy_store, "rental_id", "inner")
        .groupBy("store_id")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(15,2)").alias("amount"))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    query = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
    return finish(query, trigger)
