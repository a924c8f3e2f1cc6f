"""Exact top-k search by inner product over an impact-ordered index.

Every dimension has a list of postings, the vectors in order of their component, cut
into segments by quantised value.  A query takes the segments of all dimensions by
descending impact, the most that a segment can add to a score, and adds up what they
hold.  It stops once the impacts still to come prove that only a few vectors can be
among the best, and scores those exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Vectors in an index, and queries that are sent to it at once.
INDEX_VECTORS, QUERY_VECTORS = 20_000, 2_000
LEVELS = 16
CHECK_EVERY = 64
FEW = 64


class ImpactIndex:
    """Postings of a block of integer vectors by dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        by_id = np.argsort(ids)
        self.ids, self.vectors = ids[by_id], vectors[by_id]
        self.order = np.argsort(self.vectors, axis=0, kind="stable").T.copy()
        self.values = np.take_along_axis(self.vectors.T, self.order, 1)
        low, high = self.values[:, :1], self.values[:, -1:]
        edges = low + (high - low + 1) * np.arange(LEVELS + 1) // LEVELS
        # Segment s of dimension d holds the postings from cuts[d, s] to cuts[d, s + 1].
        self.cuts = np.array([np.searchsorted(v, e) for v, e in zip(self.values, edges)])

    def search(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors besides `own`, ties to the smaller id."""
        sums, other = np.zeros(len(self.ids), np.int64), self.ids != own
        ends = np.stack([self.values[:, 0] * query, self.values[:, -1] * query])
        least, filled = ends.min(0), self.cuts[:, 1:] > self.cuts[:, :-1]
        first = np.minimum(self.cuts[:, :-1], len(self.ids) - 1)
        edge = np.stack([np.take_along_axis(self.values, c, 1) for c in (first, self.cuts[:, 1:] - 1)])
        impact = np.where(filled, (edge * query[:, None]).max(0) - least[:, None], -1)
        dimensions, segments = np.unravel_index(np.argsort(-impact, axis=None, kind="stable"), impact.shape)
        count = int(filled.sum())
        # What each dimension can still add, before each segment is processed.
        rest = np.maximum(impact.max(1), 0)
        possible = other
        for done, (d, s) in enumerate(zip(dimensions[:count].tolist(), segments[:count].tolist()), 1):
            part = slice(self.cuts[d, s], self.cuts[d, s + 1])
            sums[self.order[d, part]] += self.values[d, part] * query[d] - least[d]
            impact[d, s] = -1
            rest[d] = max(impact[d].max(), 0)
            if done % CHECK_EVERY == 0 or done == count:
                reached = sums[other]
                if len(reached) > k:
                    sure = np.partition(reached, len(reached) - k)[len(reached) - k]
                    possible = other & (sums + rest.sum() >= sure)
                if np.count_nonzero(possible) <= max(FEW, k):
                    break
        members = np.flatnonzero(possible)
        scores = self.vectors[members] @ query
        best = np.lexsort((self.ids[members], -scores))[:k]
        return self.ids[members[best]], scores[best]


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(rows, -1)


def nearest(
    vectors: DataFrame, is_query, k: int = 5, scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The k vectors with the highest integer inner product for each query.

    Components are turned into floor(scale * x).  Queries are the rows for which the
    condition `is_query` holds; all rows but the query's own are searched.  Returns
    `query_id`, `rank` from 1, the vector's id and `score`; ties go to the smaller id.

    Vectors that are null or empty, or have a null or non-finite component, take no
    part.  Shorter vectors are filled with zeros.  Of several vectors with one id the
    least counts.
    Blocks of queries meet blocks of vectors, so no task holds all of either.
    """
    whole = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    finite = F.forall(vector_column, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    rows = vectors.where(F.col(id_column).isNotNull() & (F.size(vector_column) > 0) & finite)
    rows = rows.select(F.col(id_column).cast("long").alias("id"), F.struct(whole.alias("vector"), is_query.alias("query")).alias("row"))
    rows = rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")
    size = rows.agg(F.count("*"), F.count_if("query"), F.max(F.size("vector"))).first()
    blocks, query_blocks = (max(1, -(-n // most)) for n, most in ((size[0], INDEX_VECTORS), (size[1], QUERY_VECTORS)))
    width = size[2] or 1
    full = F.slice(F.concat("vector", F.array_repeat(F.lit(0).cast("long"), width)), 1, width)
    held = rows.select("id", full.alias("vector"), "query", F.xxhash64("id").alias("hash"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    indexed = held.select("id", "vector", F.pmod("hash", F.lit(blocks)).cast("int").alias("block"), every(query_blocks).alias("queries"))
    asked = held.where("query").select(
        "id", "vector", every(blocks).alias("block"), F.pmod("hash", F.lit(query_blocks)).cast("int").alias("queries")
    )

    def search(index: pa.Table, queries: pa.Table) -> pa.Table:
        found = [], [], []
        if len(index) and len(queries):
            held = ImpactIndex(index.column("id").to_numpy(), _matrix(index.column("vector"), len(index)))
            for own, query in zip(queries.column("id").to_pylist(), _matrix(queries.column("vector"), len(queries))):
                ids, scores = held.search(query, own, k)
                for column, values in zip(found, (np.full(len(ids), own), ids, scores)):
                    column.append(values)
        joined = [np.concatenate(c) if c else np.zeros(0, np.int64) for c in found]
        return pa.table(joined, names=["query_id", "id", "score"])

    key = "block", "queries"
    best = indexed.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_column), "score")
