"""What the tables of a folder really hold, whatever they are."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.sources.folders import entries

# Two to this power registers estimate the number of distinct values, to about one percent.
REGISTERS = 14
COLUMNS = "table_name string, column_name string, position int, type string, rows bigint, nulls bigint, distinct_values bigint"


def profile_table(table: DataFrame, name: str) -> DataFrame:
    """A row per column: its type, rows, NULLs and about how many values, in one pass over the table."""
    columns = [F.col(f"`{c}`") for c in table.columns]
    # Sketches take few types, and hashes of values stand for all of them.
    values = lambda c: F.hll_sketch_estimate(F.hll_sketch_agg(F.when(c.isNotNull(), F.xxhash64(c)), REGISTERS))
    counts = [F.struct(F.count_if(c.isNull()).alias("nulls"), F.coalesce(values(c), F.lit(0)).alias("distinct_values")) for c in columns]
    found = table.agg(F.count("*").alias("rows"), F.array(*counts).alias("counts"))
    names = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("type")) for f in table.schema])
    told = found.select("rows", F.posexplode(F.arrays_zip(names.alias("of"), "counts")).alias("at", "column"))
    return told.select(
        F.lit(name).alias("table_name"), "column.of.column_name", (F.col("at") + 1).alias("position"), "column.of.type",
        "rows", "column.counts.nulls", "column.counts.distinct_values",
    )


def profile_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The columns of every Parquet table in a folder, with their types and counts.

    The folder's content says which tables there are; `film` and `film.parquet` are both
    the table film.  Distinct values are estimated to about one percent.
    """
    paths = {name.removesuffix(".parquet"): f"{folder.rstrip('/')}/{name}" for name in entries(spark, folder) if name[0] not in "._"}
    profiles = [profile_table(spark.read.parquet(path), name) for name, path in sorted(paths.items())]
    return reduce(DataFrame.unionByName, profiles) if profiles else spark.createDataFrame([], COLUMNS)
