"""Hard negatives for contrastive training, found by angular triangle filtering.

Every vector is stored with its angles to a few reference directions.  By the triangle
inequality two vectors are at least as far apart as their angles to one direction
differ, and at most as far as these add up to.  With the norms this bounds their score,
rounded outwards.  Stored in the order of these angles, consecutive vectors form windows
with bounds of their own, and only windows that can hold a wanted score are scored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm import shared_files
from reelhouse.llm.whole_vectors import inner_products, matrix, whole_vectors
from reelhouse.session import work_dir

# The vectors with the least hashed ids serve as reference directions.
REFERENCES = 16
# Vectors that a task holds, those of a window, and anchors that are sent past them at once.
BLOCK, WINDOW, ANCHORS = 20_000, 128, 64
# Stored angles are off by less than this.
ANGLE_ERROR = 1e-5


def angles_to(vectors: np.ndarray, directions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Norms, and angles to each direction; a vector of zeros is at a right angle to all."""
    norms = np.sqrt((vectors.astype(float) ** 2).sum(1))
    cosines = vectors.astype(float) @ directions.T / np.maximum(norms, 1e-300)[:, None]
    return norms, np.arccos(np.clip(cosines, -1, 1))


class Block:
    """Vectors in stored order, with the bounds of each window."""

    def __init__(self, table: pa.Table, width: int = WINDOW):
        self.ids, self.labels = table.column("id").to_numpy(), np.array(table.column("label").to_pylist(), object)
        self.vectors = matrix(table.column("vector"), len(table))
        angles, norms = matrix(table.column("angles"), len(table)), table.column("norm").to_numpy()
        starts = np.arange(0, len(table), width)
        self.window = np.arange(len(table)) // width
        self.least, self.most = np.minimum.reduceat(angles, starts), np.maximum.reduceat(angles, starts)
        self.short, self.long = np.minimum.reduceat(norms, starts), np.maximum.reduceat(norms, starts)

    def bounds(self, angles: np.ndarray, norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest score that each anchor can have in each window."""
        angles = angles[:, None]
        apart = np.maximum(self.least - angles, angles - self.most).max(2)
        # Two angles that add up to more than a half turn leave what is missing to a full one.
        low, high = self.least + angles, self.most + angles
        reach = np.where(high < np.pi, high, np.where(low > np.pi, 2 * np.pi - low, np.pi)).min(2)
        best, worst = np.cos(np.maximum(apart - ANGLE_ERROR, 0)), np.cos(np.minimum(reach + ANGLE_ERROR, np.pi))
        norms = norms[:, None]
        return (
            np.floor(worst * np.where(worst > 0, self.short, self.long) * norms),
            np.ceil(best * np.where(best > 0, self.long, self.short) * norms),
        )

    def scored(self, anchors: np.ndarray, wanted: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each anchor the places of the vectors in its wanted windows, and their scores."""
        places = np.flatnonzero(wanted.any(0)[self.window])
        scores = inner_products(anchors, self.vectors[places])
        for row, mine in zip(scores, wanted):
            inside = mine[self.window[places]]
            yield places[inside], row[inside]


def _past_blocks(anchors: str, work: Callable[[Block, pa.Table], pa.RecordBatch]) -> Callable:
    """Task code that sends the anchors stored at `anchors` past each block of the rows it gets."""
    size, width, at_once = BLOCK, WINDOW, ANCHORS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= size:
                yield from search(held)
                held = []
        yield from search(held)

    def search(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if sum(map(len, held)):
            block = Block(pa.Table.from_batches(held), width)
            for some in shared_files.batches(anchors, at_once):
                yield work(block, some)

    return run


def _batch(columns: dict[str, list[np.ndarray]]) -> pa.RecordBatch:
    joined = [pa.array(np.concatenate(c) if c else np.zeros(0, np.int64)) for c in columns.values()]
    return pa.RecordBatch.from_arrays(joined, names=list(columns))


def _nearest_alike(most: int) -> Callable[[Block, pa.Table], pa.RecordBatch]:
    """The `most` vectors of an anchor's own label that score highest in a block."""

    def work(block: Block, anchors: pa.Table) -> pa.RecordBatch:
        least, best = block.bounds(matrix(anchors.column("angles"), len(anchors)), anchors.column("norm").to_numpy())
        labels, own = anchors.column("label").to_pylist(), anchors.column("id").to_numpy()
        alike = {label: np.bincount(block.window[block.labels == label], minlength=len(block.short)) for label in set(labels)}
        wanted = np.zeros(best.shape, bool)
        for i, label in enumerate(labels):
            # A score that enough vectors are sure to reach; the anchor may be one of them.
            order = np.argsort(-least[i])
            sure = np.searchsorted(np.cumsum(alike[label][order]), most + 1)
            wanted[i] = (alike[label] > 0) & (best[i] >= (least[i][order[sure]] if sure < len(order) else -np.inf))
        found: dict[str, list[np.ndarray]] = {"anchor": [], "id": [], "score": []}
        for label, anchor, (places, scores) in zip(labels, own, block.scored(matrix(anchors.column("vector"), len(anchors)), wanted)):
            fit = (block.labels[places] == label) & (block.ids[places] != anchor)
            ids, scores = block.ids[places[fit]], scores[fit]
            first = np.lexsort((ids, -scores))[:most]
            for column, values in zip(found.values(), (np.full(len(first), anchor), ids[first], scores[first])):
                column.append(values)
        return _batch(found)

    return work


def _within(most: int, percent: tuple[int, int]) -> Callable[[Block, pa.Table], pa.RecordBatch]:
    """The `most` best vectors of other labels whose score lies in each positive's range."""

    def work(block: Block, anchors: pa.Table) -> pa.RecordBatch:
        least, best = block.bounds(matrix(anchors.column("angles"), len(anchors)), anchors.column("norm").to_numpy())
        ranges = []
        for positives in anchors.column("positives").to_pylist():
            limits = [(-(-percent[0] * p["score"] // 100), percent[1] * p["score"] // 100) for p in positives]
            ranges.append(tuple(np.array(limits).T))
        wanted = np.array([
            ((best[i] >= low[:, None]) & (least[i] <= high[:, None]) & (low <= high)[:, None]).any(0) for i, (low, high) in enumerate(ranges)
        ])
        found: dict[str, list[np.ndarray]] = {"anchor": [], "positive": [], "positive_score": [], "id": [], "score": []}
        rows = zip(anchors.select(["id", "label", "positives"]).to_pylist(), ranges)
        for (anchor, (low, high)), (places, scores) in zip(rows, block.scored(matrix(anchors.column("vector"), len(anchors)), wanted)):
            fit = (block.labels[places] != anchor["label"]) & (scores >= low.min()) & (scores <= high.max())
            ids, scores = block.ids[places[fit]], scores[fit]
            order = np.lexsort((ids, -scores))
            ids, scores = ids[order], scores[order]
            for positive, lowest, highest in zip(anchor["positives"], low, high):
                start = np.searchsorted(-scores, -highest)
                end = min(start + most, np.searchsorted(-scores, -lowest, side="right"))
                n = max(end - start, 0)
                values = np.full(n, anchor["id"]), np.full(n, positive["id"]), np.full(n, positive["score"]), ids[start : start + n], scores[start : start + n]
                for column, more in zip(found.values(), values):
                    column.append(more)
        return _batch(found)

    return work


def mine(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Vectors of other labels that are nearly as close to an anchor as its positives.

    Anchors are the rows for which `is_anchor` holds.  An anchor's positives are the
    `positives` other vectors of its label that score highest, by the inner product of
    components turned into floor(scale * x).  For each positive the `negatives` best
    vectors of other labels are returned whose score lies within `percent` of the
    positive's: `anchor_id`, `positive_id`, `rank` from 1, `negative_id` and both
    scores.  Ties go to the smaller id; where fewer vectors fit, there are fewer rows.

    Rows without id or label and those with a null, empty or non-finite vector take no
    part; of rows with one id the least counts.  Vectors are stored once in the session's
    shared checkpoint folder, and each task sends the stored anchors past its own.
    """
    spark, folder = vectors.sparkSession, work_dir(vectors.sparkSession, "hard_negatives")

    def save(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    labelled = vectors.where(F.col(label_column).isNotNull())
    rows = save(whole_vectors(labelled, scale, id_column, vector_column, label=F.col(label_column), anchor=F.coalesce(is_anchor, F.lit(False))), "vectors")
    chosen = rows.orderBy(F.xxhash64("id"), "id").limit(REFERENCES).select("vector").collect()
    directions = np.array([r.vector for r in chosen], float, ndmin=2)
    directions /= np.maximum(np.sqrt((directions**2).sum(1)), 1e-300)[:, None]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            norms, angles = angles_to(matrix(pa.chunked_array([batch.column("vector")]), len(batch)), directions)
            near = angles.argmin(1)
            added = pa.array(norms), pa.array(list(angles), pa.list_(pa.float64())), pa.array(near.astype(np.int32)), pa.array(angles.min(1))
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, "norm", "angles", "near", "angle"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    measured = rows.mapInArrow(measure, f"{fields}, norm double, angles array<double>, near int, angle double")
    stored = save(measured.repartitionByRange("near", "angle", "id").sortWithinPartitions("near", "angle", "id"), "by_angle")
    searched = stored.select("id", "label", "vector", "norm", "angles")
    anchors = save(stored.where("anchor").select(*searched.columns), "anchors")

    def best(found: DataFrame, keys: list[str], most: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    alike = searched.mapInArrow(_past_blocks(f"{folder}/anchors", _nearest_alike(positives)), "anchor long, id long, score long")
    chosen = best(alike, ["anchor"], positives).groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    save(anchors.join(chosen, "id"), "with_positives")
    fields = "anchor long, positive long, positive_score long, id long, score long"
    others = searched.mapInArrow(_past_blocks(f"{folder}/with_positives", _within(negatives, percent)), fields)
    return best(others, ["anchor", "positive"], negatives).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
        F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
    )
