"""Length of a union of time intervals per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sliced(df: DataFrame, key: str, start: str, end: str, origin_us: int, slice_us: int) -> DataFrame:
    """Cut each interval at fixed slice boundaries: rows (key, _slice, _s, _e) in microseconds.

    The union length is additive over disjoint slices, so computing it per
    (key, slice) and summing is exact, and a key with very many intervals is
    spread over many slices instead of one window partition.
    """
    s = F.unix_micros(F.col(start))
    e = F.unix_micros(F.col(end))
    iv = df.select(F.col(key), s.alias("_s"), e.alias("_e")).where(F.col("_e") > F.col("_s"))
    first = F.floor((F.col("_s") - F.lit(origin_us)) / F.lit(slice_us)).cast("long")
    last = F.floor((F.col("_e") - F.lit(1) - F.lit(origin_us)) / F.lit(slice_us)).cast("long")
    pieces = iv.select(key, "_s", "_e", F.explode(F.sequence(first, last)).alias("_slice"))
    lo = F.lit(origin_us) + F.col("_slice") * F.lit(slice_us)
    return pieces.select(
        key, "_slice", F.greatest("_s", lo).alias("_s"), F.least("_e", lo + F.lit(slice_us)).alias("_e")
    )


def _union_length(pieces: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``, the union length of the pieces' [_s, _e) in microseconds.

    With intervals sorted by start, an interval adds what lies beyond the
    furthest end of the earlier ones: max(0, _e - max(_s, reach)).  Earlier
    intervals all start no later, so their union past this start is exactly
    [_s, reach).  One running maximum and a sum give the union length.
    """
    w = Window.partitionBy(*keys).orderBy("_s", "_e").rowsBetween(Window.unboundedPreceding, -1)
    reach = F.max("_e").over(w)
    added = F.greatest(F.col("_e") - F.greatest(F.col("_s"), F.coalesce(reach, F.col("_s"))), F.lit(0))
    return pieces.select(*keys, added.alias("_added")).groupBy(*keys).agg(F.sum("_added").alias("micros"))


def union_length_sliced(df: DataFrame, key: str, start: str, end: str, origin_us: int, slice_us: int) -> DataFrame:
    """Per ``key``, the length in microseconds of the union of [start, end), computed per time slice."""
    per_slice = _union_length(sliced(df, key, start, end, origin_us, slice_us), [key, "_slice"])
    return per_slice.groupBy(key).agg(F.sum("micros").alias("micros"))


def union_length_micros(df: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Per ``key``, the total length in microseconds of the union of [start, end)."""
    s = F.unix_micros(F.col(start))
    e = F.unix_micros(F.col(end))
    iv = df.select(F.col(key), s.alias("_s"), e.alias("_e")).where(F.col("_e") > F.col("_s"))
    return _union_length(iv, [key])
