"""Partition counts that follow the number of rows, so that the memory of one task does not."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Rows of a stored table that one task of a shuffle gets, about.
ROWS_PER_TASK = 250_000
# Ids and names shrink to a few bytes a row in files and shuffles: this can be a million rows or more.
TASK_SIZE = "8m"


def tasks_for(*stored: DataFrame, rows_per_task: int | None = None) -> int:
    """How many tasks to deal the rows of stored tables to, at least one per core.

    Counting a whole Parquet table reads no more than its files' footers.
    """
    rows = sum(table.count() for table in stored)
    return max(stored[0].sparkSession.sparkContext.defaultParallelism, -(-rows // (rows_per_task or ROWS_PER_TASK)))


@contextmanager
def shuffles_for(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Jobs that run inside begin each shuffle with at least `tasks` partitions.

    Adaptive execution joins those that turn out small, up to TASK_SIZE, which is also
    what one task reads of stored files.
    """
    first = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    usual = int(spark.conf.get(first, None) or spark.conf.get("spark.sql.shuffle.partitions"))
    settings = {
        first: str(max(tasks, usual)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_SIZE,
        "spark.sql.files.maxPartitionBytes": TASK_SIZE,
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
