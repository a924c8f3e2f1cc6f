"""Near-duplicate documents: an n-gram Jaccard join with Bayesian candidate pruning.

Documents are compared by their sets of five-word shingles; a link joins two with a
Jaccard similarity of at least the threshold.  The steps:

1. Each text gets the hash of its set, which collapses exact copies however many there
   are, and a MinHash sketch.
2. Sets that agree in a band of the sketch meet.  Their MinHash values are compared a
   few at a time, and a pair is dropped once the posterior probability that it reaches
   the threshold is below the tolerance.  What stays connects sets to clusters.
3. Within a cluster, pairs pass the same pruning and are then verified on the full
   shingle sets.

Large buckets and clusters are cut into blocks, and each pair of blocks is a task's
work of bounded size.  Tasks return a row per set, not per pair: how many links it has
and one set that it is connected with.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import word_arrays
from reelhouse.llm.batches import kept_whole, map_texts, row_key
from reelhouse.llm.components import connected_components
from reelhouse.session import work_dir

SHINGLE = 5
BANDS, BAND_VALUES = 20, 4
VALUES = BANDS * BAND_VALUES
STEP = 16
TOLERANCE = 1e-4
# Sets, and shingles, that a block holds; a task compares two blocks at a time.
BLOCK_SETS, BLOCK_SHINGLES = 1024, 1_000_000
_RANDOM = np.random.default_rng(2024)
FLIPS = _RANDOM.integers(0, 1 << 32, VALUES, dtype=np.uint32)
FACTORS = _RANDOM.integers(0, 1 << 31, VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, sorted, and where each text's begin.

    A text of fewer than SHINGLE words is one shingle, one without words has none.
    """
    words, bounds = word_arrays.word_hashes(texts)
    counts = np.diff(bounds)
    padded = np.append(words, np.zeros(SHINGLE, np.uint64))
    rolled = np.zeros(len(words), np.uint64)
    text_of = np.repeat(np.arange(len(texts)), counts)
    left = bounds[1:][text_of] - np.arange(len(words))
    for k in range(SHINGLE):
        inside = left > k
        rolled = word_arrays.mix(rolled + np.where(inside, padded[k : k + len(words)], np.uint64(k)))
    first = np.arange(len(words)) == bounds[:-1][text_of]
    keep = (left >= SHINGLE) | first
    shingles, text_of = rolled[keep], text_of[keep]
    order = np.lexsort((shingles, text_of))
    shingles, text_of = shingles[order], text_of[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text_of[1:] != text_of[:-1])
    return shingles[new], np.searchsorted(text_of[new], np.arange(len(texts) + 1))


def set_hashes(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash for each text's whole set."""
    before = np.concatenate([np.zeros(1, np.uint64), np.cumsum(word_arrays.mix(shingles))])
    return word_arrays.mix(before[bounds[1:]] - before[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def sketches(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """VALUES MinHash values of each text that has shingles; zeros for the others."""
    made = np.zeros((len(bounds) - 1, VALUES), np.uint32)
    some = np.diff(bounds) > 0
    if some.any():
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        for k in range(VALUES):
            made[some, k] = np.minimum.reduceat((short ^ FLIPS[k]) * FACTORS[k], bounds[:-1][some])
    return made


def least_matches(threshold: float, tolerance: float = TOLERANCE) -> np.ndarray:
    """Matches needed after each STEP values to stay in the comparison.

    With every similarity equally likely beforehand, m matches of n values leave a
    Beta(m + 1, n - m + 1) distribution; its mass from the threshold on must reach the
    tolerance.
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    needed = []
    for n in range(STEP, VALUES + 1, STEP):
        m = np.arange(n + 1)[:, None]
        log = m * np.log(grid) + (n - m) * np.log1p(-grid)
        mass = np.exp(log - log.max(1, keepdims=True))
        reach = mass[:, grid >= threshold].sum(1) / mass.sum(1)
        needed.append(int(np.argmax(reach >= tolerance)))
    return np.array(needed)


def likely(sketch: np.ndarray, a: np.ndarray, b: np.ndarray, needed: np.ndarray) -> np.ndarray:
    """Places of the pairs that stay likely to reach the threshold to the last value."""
    alive, matches = np.arange(len(a)), np.zeros(len(a), np.int64)
    for i, least in enumerate(needed):
        part = slice(i * STEP, (i + 1) * STEP)
        matches = matches + (sketch[a[alive], part] == sketch[b[alive], part]).sum(1)
        stay = matches >= least
        alive, matches = alive[stay], matches[stay]
    return alive


class Groups:
    """Nodes 0 to n - 1 merged into groups, each named by one of its nodes."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        root = self.root
        for x, y in zip(a.tolist(), b.tolist()):
            while root[x] != x:
                x = root[x]
            while root[y] != y:
                y = root[y]
            root[max(x, y)] = min(x, y)
        while (root[root] != root).any():
            root = root[root]
        self.root = root


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of a partition sorted by `cell`, in tables that never cut a cell apart."""
    held: list[pa.RecordBatch] = []  # the rows so far of the last cell
    for batch in batches:
        if not len(batch):
            continue
        cells = batch.column(0).to_numpy()
        last = int(np.searchsorted(cells, cells[-1]))
        if held and (last or held[0].column(0)[0].as_py() != cells[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        elif last:
            yield pa.Table.from_batches([batch.slice(0, last)])
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def _sketch_rows(table: pa.Table) -> np.ndarray:
    raw = b"".join(table.column("sketch").to_pylist())
    return np.frombuffer(raw, np.uint32).reshape(-1, VALUES)


def _connect_likely(needed: np.ndarray) -> Callable:
    """Connects the sets of each cell whose sketches are likely similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gc.disable()
        for table in _whole_cells(batches):
            cell, mixed = table.column("cell").to_numpy(), table.column("mixed").to_numpy(zero_copy_only=False)
            block, ids, sketch = table.column("block").to_numpy(), table.column("set_id").to_numpy(), _sketch_rows(table)
            groups, near = Groups(len(cell)), np.arange(len(cell))
            ends = np.searchsorted(cell, cell, side="right")
            for apart in range(1, len(cell)):
                near = near[near + apart < ends[near]]
                if not len(near):
                    break
                far = near + apart
                # Within mixed cells only pairs of different blocks are new.
                new = (groups.root[near] != groups.root[far]) & ~(mixed[near] & (block[near] == block[far]))
                a, b = near[new], far[new]
                found = likely(sketch, a, b, needed)
                if len(found):
                    groups.join(a[found], b[found])
            joined = np.flatnonzero(groups.root != np.arange(len(cell)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[joined]), pa.array(ids[groups.root[joined]])], names=["a", "b"])

    return run


def _verify(needed: np.ndarray, threshold: float) -> Callable:
    """Counts each set's links within its cell, verified on the shingles themselves."""

    def one_cell(table: pa.Table) -> pa.RecordBatch:
        # Repeated ids bring a set's text more than once, or another text: one true one stays.
        rows = set_hashes(*shingle_sets([t or "" for t in table.column("text").to_pylist()])) == table.column("set_id").to_numpy()
        rows = np.flatnonzero(rows)
        table = table.take(rows[np.unique(table.column("set_id").to_numpy()[rows], return_index=True)[1]])
        n, sketch, copies = len(table), _sketch_rows(table), table.column("copies").to_numpy()
        mixed, block = table.column("mixed")[0].as_py(), table.column("block").to_numpy()
        shingles, bounds = shingle_sets(table.column("text").to_pylist())
        names, ids = np.unique(shingles, return_inverse=True)
        sizes, marked = np.diff(bounds), np.zeros(len(names), bool)
        links, groups = np.zeros(n, np.int64), Groups(n)
        for i in range(n - 1):
            others = np.arange(i + 1, n)
            if mixed:
                others = others[block[i + 1 :] != block[i]]
            others = others[np.minimum(sizes[others], sizes[i]) >= threshold * np.maximum(sizes[others], sizes[i])]
            others = others[likely(sketch, np.full(len(others), i), others, needed)]
            if not len(others):
                continue
            marked[ids[bounds[i] : bounds[i + 1]]] = True
            shared = np.array([np.count_nonzero(marked[ids[bounds[j] : bounds[j + 1]]]) for j in others])
            marked[ids[bounds[i] : bounds[i + 1]]] = False
            linked = others[shared >= threshold * (sizes[i] + sizes[others] - shared) - 1e-9]
            links[i] += copies[linked].sum()
            links[linked] += copies[i]
            apart = linked[groups.root[linked] != groups.root[i]]
            if len(apart):
                groups.join(np.full(len(apart), i), apart)
        own = table.column("set_id").to_numpy()
        return pa.RecordBatch.from_arrays(
            [pa.array(own), pa.array(own[groups.root]), pa.array(links)], names=["a", "b", "links"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gc.disable()
        for table in _whole_cells(batches):
            cell = table.column("cell").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(cell)) + 1).tolist(), len(cell)]
            for start, end in zip(cuts, cuts[1:]):
                if end - start > 1:
                    yield one_cell(table.slice(start, end - start))

    return run


def _in_cells(members: DataFrame, group: str, blocks: Column) -> DataFrame:
    """Members dealt to cells: the group itself, or each pair of its blocks."""
    split = members.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("set_id", F.lit(7)), F.col("blocks")))
    paired = split.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    low, high = F.least("block", "other"), F.greatest("block", "other")
    return paired.withColumn("mixed", F.col("block") != F.col("other")).withColumn("cell", F.xxhash64(group, low, high))


def _store(spark: SparkSession) -> Callable[[DataFrame], DataFrame]:
    """Writes tables to a folder of their own in the shared checkpoint folder, and reads them again."""
    folder, written = work_dir(spark, "near_duplicates"), iter(range(1000))

    def save(table: DataFrame, *parted_by: str) -> DataFrame:
        path = f"{folder}/{next(written)}"
        table.write.partitionBy(*parted_by).parquet(path)
        return spark.read.schema(table.schema).parquet(path)

    return save


def _candidates(texts: DataFrame, threshold: float, save: Callable) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fingerprints by `key`, their distinct sets, and those sets that may have near copies."""

    def fingerprints(texts: list[str | None]) -> dict:
        shingles, bounds = shingle_sets([t or "" for t in texts])
        sizes, sketch = np.diff(bounds), sketches(shingles, bounds)
        set_id = set_hashes(shingles, bounds)
        return {
            "set_id": pa.array(set_id, mask=sizes == 0), "size": sizes,
            "sketch": [row.tobytes() if n else None for row, n in zip(sketch, sizes)],
        }

    prints = save(map_texts(texts, "key", "text", fingerprints, "set_id long, size long, sketch binary"))
    sets = save(
        prints.where("set_id is not null")
        .groupBy("set_id")
        .agg(F.min("key.id").alias("first_id"), F.min("key").alias("key"), F.count("*").alias("copies"), F.max("size").alias("size"), F.max("sketch").alias("sketch"))
    )
    band = lambda i: F.xxhash64(F.substr("sketch", i * (4 * BAND_VALUES) + 1, F.lit(4 * BAND_VALUES)), i)
    bands = sets.select("set_id", F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), band)).alias("band"))
    full = bands.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    meeting = bands.join(full, "band").join(sets.select("set_id", "sketch"), "set_id")
    cells = _sorted_cells(_in_cells(meeting, "band", F.ceil(F.col("members") / BLOCK_SETS)))
    clusters = save(connected_components(cells.mapInArrow(_connect_likely(least_matches(threshold)), "a long, b long"), save))

    sized = clusters.join(sets, clusters["node"] == sets["set_id"]).drop("node")
    totals = sized.groupBy("component").agg(F.count("*").alias("members"), F.sum("size").alias("shingles"))
    return prints, sets, save(sized.join(totals, "component"))


def _sorted_cells(rows: DataFrame, *columns: str) -> DataFrame:
    return rows.select("cell", "mixed", "block", "set_id", "sketch", *columns).repartition("cell").sortWithinPartitions("cell")


def _classes(sets: DataFrame, members: DataFrame, texts: DataFrame, threshold: float, save: Callable) -> DataFrame:
    """The class of each set and its number of links, verified on the texts of the members."""
    blocks = F.greatest(F.ceil(F.col("members") / BLOCK_SETS), F.ceil(F.col("shingles") / BLOCK_SHINGLES))
    cells = _sorted_cells(_in_cells(members.join(texts, "key"), "component", blocks), "copies", "text")
    verified = save(cells.mapInArrow(_verify(least_matches(threshold), threshold), "a long, b long, links long"))

    classes = connected_components(verified, save)
    links = verified.groupBy(F.col("a").alias("set_id")).agg(F.sum("links").alias("links"))
    named = sets.join(classes.withColumnRenamed("node", "set_id"), "set_id", "left").join(links, "set_id", "left")
    named = named.select("set_id", "first_id", "copies", "links", F.coalesce("component", "set_id").alias("component"))
    least = named.groupBy("component").agg(F.min("first_id").alias("class_id"))
    return save(named.join(least, "component").select("set_id", "component", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))


def _parted(rows: DataFrame, doubts: DataFrame) -> DataFrame:
    """The rows, marked as doubtful where their key is one of the `doubts`.

    Both sides are always dealt by key, so the texts move once at every size.
    """
    marked = rows.join(doubts.withColumn("doubtful", F.lit(True)).hint("merge"), "key", "left")
    return marked.select("key", "row", F.coalesce("doubtful", F.lit(False)).alias("doubtful"))


def find_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The class of near duplicates of every document, and its number of links.

    Words are runs of letters and digits, in lower case; in scripts without blanks
    between words, such as Chinese, each character is one.  Two documents are linked if
    their shingle sets have a Jaccard similarity of at least `threshold`; a class holds
    all that are connected by links and is named by its least id.  Returns the id,
    `class_id` and `n_links`, a row for every row given.

    Exact copies are linked with each other and with each other's partners.  A text
    that is null or without words is linked with nothing and a class of its own.
    Intermediate tables are written to the session's shared checkpoint folder.
    """
    save = _store(docs.sparkSession)
    texts = docs.select(row_key(id_column, text_column).alias("key"), F.col(text_column).cast("string").alias("text"))
    prints, sets, members = _candidates(texts, threshold, save)
    known = _classes(sets, members, texts, threshold, save)
    return prints.join(known, "set_id", "left").select(
        F.col("key.id").alias(id_column), F.coalesce("class_id", "key.id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")
    )


def keep_one_of_each(docs: DataFrame, threshold: float = 0.8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Of each class of near duplicates the document with the least id, with all its columns.

    Of rows that repeat both id and text one stays.  Rows that share only the id are
    documents of their own, and a null id comes before all others.

    Only documents that may have a copy are in doubt.  All are written once, parted by
    that, so later steps read and move the texts in doubt alone.
    """
    save = _store(docs.sparkSession)
    key = row_key(id_column, text_column)
    rows = docs.select(key.alias("key"), kept_whole(docs).alias("row"))
    text = F.col("row").getField(text_column).cast("string").alias("text")
    prints, sets, members = _candidates(rows.select("key", text), threshold, save)
    shared = sets.where("copies > 1").select("set_id").union(members.select("set_id")).distinct()
    wordless = prints.where("set_id is null").groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    doubts = prints.join(shared, "set_id", "left_semi").select("key").union(wordless.select("key")).distinct()
    parted = save(_parted(rows, save(doubts)), "doubtful")
    doubtful = parted.where("doubtful").drop("doubtful")
    known = _classes(sets, members, doubtful.select("key", text), threshold, save)
    first = sets.join(known, "set_id").groupBy("component").agg(F.min("key").alias("key"))
    stay = save(first.select("key").union(wordless.select("key")))
    kept = doubtful.join(stay, "key", "left_semi").dropDuplicates(["key"])
    return parted.where("not doubtful").select("row.*").union(kept.select("row.*"))
