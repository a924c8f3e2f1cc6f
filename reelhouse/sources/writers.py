"""Writers: CSV and Parquet outputs, extracts, typed loads and monthly partitions.

Every writer replaces its target in full (or, for monthly partitions, exactly
the months it writes) and reports what it wrote by reading the result back,
so a report never disagrees with the files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions import dates
from reelhouse.schema import Table, table
from reelhouse.sources import extracts

MANIFEST = "output string, rows bigint, path string"

# CSV settings that keep values intact: NULL as empty, doubled quotes, no
# trimming, timestamps to the microsecond.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "multiLine": "true",
}


def csv_ready(df: DataFrame) -> DataFrame:
    """Arrays and binaries as JSON and hex text, since CSV has no such types."""
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            out.append(F.to_json(F.col(f"`{f.name}`")).alias(f.name))
        elif isinstance(f.dataType, T.BinaryType):
            out.append(F.lower(F.hex(F.col(f"`{f.name}`"))).alias(f.name))
        else:
            out.append(F.col(f"`{f.name}`"))
    return df.select(*out)


def write_csv(df: DataFrame, path: str) -> None:
    """Comma-separated with a header, replacing the target folder."""
    csv_ready(df).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def write_output(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    if fmt == "csv":
        write_csv(df, path)
    elif fmt == "parquet":
        df.write.mode("overwrite").parquet(path)
    else:
        raise ValueError(f"unknown format {fmt!r}; use 'csv' or 'parquet'")


def read_output(spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | None = None) -> DataFrame:
    if fmt == "csv":
        reader = spark.read.options(**CSV_OPTIONS)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.csv(path)
    return spark.read.parquet(path)


def manifest(spark: SparkSession, rows: list[tuple[str, int, str]], schema: str = MANIFEST) -> DataFrame:
    """A report of what a writer wrote: one row per output."""
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------- extracts


def _array_literal(c: Column) -> Column:
    """An array of strings as ``{a,"b c",NULL}``."""

    def element(e: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(F.replace(e, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"')), F.lit('"')
        )
        needs_quotes = (e == "") | (F.upper(e) == "NULL") | e.rlike(r'[{},"\\\s]')
        return F.when(e.isNull(), F.lit("NULL")).when(needs_quotes, quoted).otherwise(e)

    return F.concat(F.lit("{"), F.array_join(F.transform(c, element), ","), F.lit("}"))


def _timestamp_text(c: Column) -> Column:
    us = F.pmod(F.unix_micros(c), F.lit(dates.MICROS_PER_SECOND))
    frac = F.regexp_replace(F.lpad(us.cast("string"), 6, "0"), "0+$", "")
    return F.concat(
        F.date_format(c, "yyyy-MM-dd HH:mm:ss"),
        F.when(us == 0, F.lit("")).otherwise(F.concat(F.lit("."), frac)),
        F.lit("+00"),
    )


def field_out(c: Column, dtype: T.DataType) -> Column:
    """One value in extract form, before the NULL mark and escaping."""
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("t")).when(~c, F.lit("f"))
    if isinstance(dtype, T.TimestampType):
        return _timestamp_text(c)
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, T.BinaryType):
        return F.concat(F.lit("\\x"), F.lower(F.hex(c)))
    if isinstance(dtype, T.ArrayType):
        return _array_literal(c)
    return c.cast("string")


def extract_line(df: DataFrame, spec: Table) -> Column:
    fields = [
        F.coalesce(extracts.escape(field_out(F.col(c.name), c.dtype)), F.lit(extracts.NULL_MARK))
        for c in spec.columns
    ]
    return F.concat_ws("\t", *fields)


def write_extract(df: DataFrame, name: str, path: str) -> None:
    """Write a table as a headerless tab-separated extract folder."""
    spec = table(name)
    df.select(extract_line(df, spec).alias("value")).write.mode("overwrite").text(path)


def read_extract(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read an extract folder back into the typed table."""
    spec = table(name)
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return extracts.parse_lines(lines, spec).select(*spec.column_names)


def scan_tsv(spark: SparkSession, path: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Headerless tab-separated extract of table ``name``, columns named by position, optionally a subset."""
    df = read_extract(spark, name, path)
    return df.select(*columns) if columns else df


# ------------------------------------------------------------------ months


def month_label(ts: Column, first: dt.date, months: int) -> Column:
    """``yyyy_MM`` of a timestamp inside the span of ``months`` months from ``first``; else NULL."""
    lo = dates.ts_literal(dt.datetime.combine(first, dt.time()))
    hi = dates.ts_literal(dt.datetime.combine(dates.add_months(first, months), dt.time()))
    return F.when((ts >= lo) & (ts < hi), F.date_format(ts, "yyyy_MM"))


def write_monthly_partitions(
    df: DataFrame,
    ts_col: str,
    path: str,
    rejected_path: str,
    first: dt.date = dt.date(2022, 1, 1),
    months: int = 7,
    extra_partition: str | None = None,
) -> None:
    """Route rows to half-open UTC month folders ``partition=yyyy_MM``; others to ``rejected_path``.

    Months are overwritten dynamically: only the months receiving rows are replaced.
    """
    # Kept for both writes, so that what made the rows runs once.
    labelled = df.withColumn("partition", month_label(F.col(ts_col), first, months)).persist()
    parts = ["partition"] + ([extra_partition] if extra_partition else [])
    (
        labelled.where(F.col("partition").isNotNull())
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(path)
    )
    rejected = labelled.where(F.col("partition").isNull()).drop("partition")
    writer = rejected.write.mode("overwrite")
    if extra_partition:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(extra_partition)
    writer.parquet(rejected_path)
    labelled.unpersist()


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet folder read with ``schema``; empty when the folder was never written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:  # a folder no batch wrote: Spark reports the path as missing
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def partition_counts(spark: SparkSession, path: str, rejected_path: str, amount: str = "amount") -> DataFrame:
    """Rows and amount per written month, plus ``rejected`` when any row was rejected."""
    payment = table("payment").struct
    with_month = T.StructType(payment.fields + [T.StructField("partition", T.StringType())])
    months = _read_or_empty(spark, path, with_month).groupBy("partition").agg(
        F.count(F.lit(1)).alias("payments"), F.sum(amount).cast("decimal(15,2)").alias("amount")
    )
    rej = (
        _read_or_empty(spark, rejected_path, payment)
        .agg(F.count(F.lit(1)).alias("payments"), F.sum(amount).cast("decimal(15,2)").alias("amount"))
        .where(F.col("payments") > 0)
        .select(F.lit("rejected").alias("partition"), "payments", "amount")
    )
    return months.select("partition", "payments", "amount").unionByName(rej)
