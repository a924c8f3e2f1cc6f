"""Tables of current rows, kept in buckets of ids and brought up to date by newer versions."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.latest import latest_per_key

# Ids per bucket; at this width a bucket of narrow rows is a file of a few hundred MB.
BUCKET_WIDTH = 5_000_000


def _path(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def written(spark: SparkSession, path: str) -> bool:
    """True if a Spark job has written a dataset at ``path`` and finished."""
    files, marker = _path(spark, f"{path}/_SUCCESS")
    return files.exists(marker)


def bucket_of(key: str, width: int) -> Column:
    return F.floor(F.col(key) / F.lit(width)).cast("long")


def seed(rows: DataFrame, path: str, key: str, width: int = BUCKET_WIDTH) -> None:
    """Write the table for the first time; a table that is there stays as it is."""
    if not written(rows.sparkSession, path):
        # Dynamic overwriting would leave no mark of a finished job.
        writer = rows.withColumn("bucket", bucket_of(key, width)).write.mode("overwrite")
        writer.option("partitionOverwriteMode", "static").partitionBy("bucket").parquet(path)


def _replace_buckets(spark: SparkSession, attempt: str, path: str) -> None:
    """Copy the staged buckets over those of the table, then mark the attempt as copied."""
    (
        spark.read.parquet(attempt)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(path)
    )
    files, marker = _path(spark, f"{attempt}/_COPIED")
    files.create(marker, True).close()


def finish_pending(spark: SparkSession, path: str, staging: str) -> None:
    """Copy what an interrupted merge had staged in full but not yet copied in full."""
    files, pattern = _path(spark, f"{staging}/*/_SUCCESS")
    for status in files.globStatus(pattern) or []:
        attempt = status.getPath().getParent().toString()
        marker = _path(spark, f"{attempt}/_COPIED")
        if not marker[0].exists(marker[1]):
            _replace_buckets(spark, attempt, path)


def merge(
    changes: DataFrame, path: str, staging: str, key: str, version: str, width: int = BUCKET_WIDTH
) -> None:
    """Put those rows into the table that are newer than what it holds for their key.

    Only the buckets of such rows are read in full, merged, staged in a new folder
    and replaced; the files of all others stay as they are.  A merge cut short
    between staging and replacing is completed first by the next one, and merging
    the same changes again changes nothing.
    """
    spark = changes.sparkSession
    finish_pending(spark, path, staging)
    newest = latest_per_key(changes, key, version).withColumn("bucket", bucket_of(key, width)).persist()
    buckets = lambda rows: [r.bucket for r in rows.select("bucket").distinct().collect()]
    # The bucket numbers prune the table's folders; there is one for BUCKET_WIDTH ids.
    held = spark.read.parquet(path).where(F.col("bucket").isin(buckets(newest)))
    stored = held.select(key, F.col(version).alias("_stored"))
    newer = newest.join(stored, key, "left").where(F.col("_stored").isNull() | (F.col(version) > F.col("_stored")))
    newer = newer.drop("_stored").persist()
    touched = buckets(newer)
    if touched:
        kept = held.where(F.col("bucket").isin(touched)).join(newer.select(key), key, "left_anti")
        attempt = f"{staging}/{uuid.uuid4().hex}"
        kept.unionByName(newer.select(*kept.columns)).write.partitionBy("bucket").parquet(attempt)
        _replace_buckets(spark, attempt, path)
    newer.unpersist()
    newest.unpersist()
