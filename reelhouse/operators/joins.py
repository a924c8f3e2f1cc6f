"""Join helpers.

Only sides whose size has been checked are broadcast.  Everything else is left
to the optimizer and adaptive execution, which pick broadcast or sort-merge
joins from runtime sizes and split skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound on rows of a side that is broadcast on purpose.
BROADCAST_MAX_ROWS = 200_000


def fits(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows; reads at most ``max_rows + 1`` of them."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` when it holds at most ``max_rows`` rows, else return it as it is."""
    return F.broadcast(df) if fits(df, max_rows) else df


def lookup(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "left") -> DataFrame:
    """Left lookup of ``right`` on a same-named key; the driving rows all stay."""
    return left.join(right, on, how)


def keep_keys_of(big: DataFrame, small: DataFrame, key: str, small_key: str | None = None) -> DataFrame:
    """Rows of ``big`` whose ``key`` appears in ``small``, before a join driven by ``small``.

    A left join from a small table to a large one cannot broadcast the large
    side; restricting the large side to the small side's keys first (a
    broadcast semi join) leaves a small table on both sides.
    """
    keys = small.select(F.col(small_key or key).alias(key)).where(F.col(key).isNotNull()).distinct()
    return big.join(bounded_broadcast(keys), key, "left_semi")
