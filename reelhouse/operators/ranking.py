"""Dense global positions in a sort order, without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import checkpoint_dir


def with_positions(df: DataFrame, order_by: list[Column], partitions: int | None = None, name: str = "_pos") -> DataFrame:
    """``df`` plus ``name``: 1, 2, ... in ``order_by`` order (ties in arbitrary but fixed order).

    Rows are range-partitioned on the order and checkpointed, so every later
    step sees the same ranges.  Each range is numbered by a window inside it,
    and the ranges' sizes (one row per range, bounded by the partition count)
    give each range its offset.  No step puts all rows in one task.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or max(spark.sparkContext.defaultParallelism, 1)
    ranged = df.repartitionByRange(n, *order_by).withColumn("_range", F.spark_partition_id())
    ranged = ranged.checkpoint(eager=True)
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_range",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    numbered = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order_by)))
    return numbered.join(F.broadcast(offsets), "_range", "inner").select(
        *[F.col(f"`{c}`") for c in df.columns], (F.col("_offset") + F.col("_local")).cast("bigint").alias(name)
    )
