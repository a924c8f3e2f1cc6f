"""Latest version of a row per key, as used by change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, version: str, columns: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Uses ``max_by`` over a struct, an ordinary aggregate with a map-side
    partial step, so a key with many versions is reduced before the shuffle
    instead of being sorted inside one window partition.
    """
    columns = columns or [c for c in df.columns if c != key]
    payload = F.struct(*[F.col(c) for c in columns])
    return (
        df.groupBy(key)
        .agg(F.max_by(payload, F.col(version)).alias("_row"))
        .select(key, *[F.col(f"_row.{c}").alias(c) for c in columns])
    )
