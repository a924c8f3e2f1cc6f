"""Vectors of whole numbers, which give exact inner products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_vectors(vectors: DataFrame, scale: int, id_column: str, vector_column: str, **others: Column) -> DataFrame:
    """A row for each id with `vector`, the components as floor(scale * x), and the `others`.

    Vectors that are null or empty, or have a null or non-finite component, and rows
    without an id are left out.  Of several rows with one id the least counts.  Shorter
    vectors are filled up with zeros.
    """
    whole = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    finite = F.forall(vector_column, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    rows = vectors.where(F.col(id_column).isNotNull() & (F.size(vector_column) > 0) & finite)
    row = F.struct(whole.alias("vector"), *(c.alias(name) for name, c in others.items()))
    rows = rows.select(F.col(id_column).cast("long").alias("id"), row.alias("row")).groupBy("id").agg(F.min("row").alias("row"))
    width = rows.agg(F.max(F.size("row.vector"))).first()[0] or 1
    full = F.slice(F.concat("row.vector", F.array_repeat(F.lit(0).cast("long"), width)), 1, width)
    return rows.select("id", full.alias("vector"), *(F.col(f"row.{name}").alias(name) for name in others))


def matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    """A column of equally long arrays as a matrix with a row for each."""
    return column.combine_chunks().flatten().to_numpy().reshape(rows, -1)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of a with all rows of b.

    Floating point is faster, and exact as long as no sum can pass 2**53.
    """
    longest = lambda m: np.sqrt((m.astype(float) ** 2).sum(1).max(initial=0))
    if longest(a) * longest(b) < 1 << 52:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T
