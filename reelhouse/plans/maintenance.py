"""Table maintenance: column defaults, new ids and upserts.

Each job returns (and where asked, writes) a new snapshot of the table rather
than changing it in place, so a rerun on the same inputs gives the same rows.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions import dates
from reelhouse.operators.latest import latest_per_key
from reelhouse.operators.ranking import with_positions
from reelhouse.schema import table

def default_value(column, now: dt.datetime) -> Column:
    d = column.default
    if d == "now":
        return dates.ts_literal(now).cast(column.dtype)
    if d == "today":
        return F.lit(dates.to_utc_datetime(now).date()).cast(column.dtype)
    if d is None:
        return F.lit(None).cast(column.dtype)
    return F.lit(str(d)).cast(column.dtype) if isinstance(d, (str, Decimal)) else F.lit(d).cast(column.dtype)


def apply_defaults(df: DataFrame, table_name: str, now: dt.datetime) -> DataFrame:
    """Supply omitted columns with the table's defaults; present columns, NULLs included, stay."""
    spec = table(table_name)
    present = set(df.columns)
    return df.select(
        *[
            (F.col(c.name).cast(c.dtype) if c.name in present else default_value(c, now)).alias(c.name)
            for c in spec.columns
        ]
    )


def assign_surrogate_keys(
    new_rows: DataFrame,
    existing: DataFrame,
    key: str,
    order_by: list[Column],
    partitions: int | None = None,
) -> DataFrame:
    """Give new rows dense ids ``M+1, M+2, ...`` in ``order_by`` order, M the current maximum.

    The positions come from :func:`with_positions`, which numbers range
    partitions locally and offsets them, so no global window is used.
    """
    current = existing.agg(F.max(key)).first()[0]
    base = int(current) if current is not None else 0
    cols = [c for c in new_rows.columns if c != key]
    positioned = with_positions(new_rows.select(*cols), order_by, partitions)
    return positioned.select((F.lit(base) + F.col("_pos")).cast("bigint").alias(key), *cols)


def upsert_latest(
    target: DataFrame, changes: DataFrame, key: str, version: str, now: dt.datetime | None = None
) -> DataFrame:
    """Merge a change feed: per key the change with the greatest ``version`` replaces the row.

    With ``now``, each applied change gets ``version = now``.  Keys only in the
    feed are inserted; other target rows stay as they are.
    """
    cols = target.columns
    winners = latest_per_key(changes.dropDuplicates(), key, version, [c for c in cols if c != key])
    if now is not None:
        winners = winners.withColumn(version, dates.ts_literal(now))
    # Adaptive execution broadcasts the keys of a feed that proves small.
    kept = target.join(changes.select(key), key, "left_anti")
    return kept.unionByName(winners.select(*cols))


def upsert_rentals(rental: DataFrame, rental_updates: DataFrame, now: dt.datetime) -> DataFrame:
    """Apply the rental change feed, stamping ``last_update = now`` on each applied change."""
    return upsert_latest(rental, rental_updates, "rental_id", "last_update", now)
