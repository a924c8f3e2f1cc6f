"""The rental change feed applied as a stream to a current-state rental table.

Each micro-batch is merged by ``operators.versioned``: the greatest ``last_update``
per rental wins whenever it arrives, and a batch replayed after a restart, or after
a crash within a merge, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators import versioned
from reelhouse.schema import table
from reelhouse.streaming.payments import AVAILABLE_NOW, finish

RENTAL = table("rental").column_names


def write_state(base: DataFrame, path: str, width: int = versioned.BUCKET_WIDTH) -> None:
    """Seed the current-state table from the base rental table, unless it exists."""
    versioned.seed(base.select(*RENTAL), path, "rental_id", width)


def apply_rental_updates(
    spark: SparkSession,
    source: str,
    state_path: str,
    checkpoint: str,
    width: int = versioned.BUCKET_WIDTH,
    files_per_batch: int | None = None,
    trigger: dict = AVAILABLE_NOW,
):
    """Merge the change feed into the state table, one micro-batch at a time.

    The default trigger consumes the files present now and stops; any other
    trigger starts a continuous run and returns the running query.
    """
    reader = spark.readStream.schema(table("rental_updates").struct)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    feed = reader.parquet(source)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        versioned.merge(batch.select(*RENTAL), state_path, f"{state_path.rstrip('/')}__staging", "rental_id", "last_update", width)

    query = (
        feed.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
    return finish(query, trigger)


def read_state(spark: SparkSession, state_path: str) -> DataFrame:
    return spark.read.parquet(state_path).select(*RENTAL)
