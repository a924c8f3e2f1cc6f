"""The prefix trie of conversations, for training on every shared beginning only once.

Conversations are sorted by their sequences of turns and cut into shards.  A shard
writes its part of the trie as balanced parentheses: one opens where a node's subtree
begins and closes where it ends.  The depth after each parenthesis is kept as its least
and greatest value per block, so the closing one is found by skipping blocks.  Between
the two lie a node's subtree: the pairs "()" in it are its leaves, and running sums over
the parentheses give what it saves.

Only nodes on the first or last path of a shard can occur in others.  These spines are
merged at the end: their parts are summed by node, then along the paths.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import work_dir

WORD = r"[^\x20\x09-\x0D]+"
# Turns of a shard, bytes of a turn's digest, and parentheses of a block.
SHARD_TURNS, DIGEST, BLOCK = 200_000, 16, 32
NO_ENDS = hashlib.sha256(b"").hexdigest()

NODES = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
# Nodes whose parent lies on a spine name it by its digest.  Rows of spines have a path
# and what hangs below the node besides the spines.
ROWS = f"{NODES}, parent binary, node binary, path string, words long, ends string"
FIELDS = pa.schema([
    *((n, pa.int64()) for n in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")), ("ends_sha256", pa.string()),
    ("parent", pa.binary()), ("node", pa.binary()), ("path", pa.string()), ("words", pa.int64()), ("ends", pa.string()),
])


class Parentheses:
    """A sequence of parentheses, +1 for an opening and -1 for a closing one."""

    def __init__(self, steps: np.ndarray):
        self.depth = np.cumsum(steps)
        filled = np.append(self.depth, np.full(-len(steps) % BLOCK, self.depth[-1]))
        # Least and greatest depth of each block, then of each two neighbours, up to the whole.
        self.least, self.most = [filled.reshape(-1, BLOCK).min(1)], [filled.reshape(-1, BLOCK).max(1)]
        while len(self.least[-1]) > 1:
            pairs = lambda a: np.append(a, a[-1:] if len(a) % 2 else a[:0]).reshape(-1, 2)
            self.least.append(pairs(self.least[-1]).min(1))
            self.most.append(pairs(self.most[-1]).max(1))

    def _scan(self, start: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """The first place from `start` to the end of its block with the wanted depth, or -1."""
        found, at = np.full(len(start), -1), start.copy()
        left = np.flatnonzero(at < len(self.depth))
        while len(left):
            hit = self.depth[at[left]] == wanted[left]
            found[left[hit]] = at[left[hit]]
            at[left] += 1
            left = left[~hit & (at[left] % BLOCK != 0) & (at[left] < len(self.depth))]
        return found

    def close(self, opened: np.ndarray) -> np.ndarray:
        """Where each of the opening parentheses is closed."""
        wanted = self.depth[opened] - 1
        inside = (opened + 1) % BLOCK != 0
        found = np.where(inside, self._scan(np.where(inside, opened + 1, len(self.depth)), wanted), -1)
        left = np.flatnonzero(found < 0)
        block, level = opened[left] // BLOCK + 1, np.zeros(len(left), int)
        holds = lambda l, b, w: (self.least[l][b] <= w) & (w <= self.most[l][b])
        # Up to the first later part of the sequence that holds the depth, then down to its first such block.
        up = np.arange(len(left))
        for l in range(len(self.least)):
            level[up] = l
            up = up[~holds(l, np.minimum(block[up], len(self.least[l]) - 1), wanted[left[up]])]
            odd = block[up] % 2 == 1
            hit = np.zeros(len(up), bool)
            later = up[~odd]  # its right neighbour comes before the parents' next one
            sibling = np.minimum(block[later] + 1, len(self.least[l]) - 1)
            hit[~odd] = holds(l, sibling, wanted[left[later]])
            block[up[hit]] += 1
            up = up[~hit]
            if not len(up):
                break
            block[up] = block[up] // 2 + 1
        for l in range(len(self.least) - 1, 0, -1):
            down = np.flatnonzero(level == l)
            block[down] *= 2
            block[down] += ~holds(l - 1, block[down], wanted[left[down]])
            level[down] = l - 1
        found[left] = self._scan(block * BLOCK, wanted[left])
        return found


def _shared_turns(digests: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """How many leading turns each conversation has in common with the one before it."""
    sizes = np.diff(begins)
    common = np.minimum(sizes, np.concatenate([[0], sizes[:-1]]))
    first = np.cumsum(common) - common
    place = np.arange(common.sum()) - np.repeat(first, common)
    before = np.concatenate([[0], begins[:-2]])
    same = (digests[np.repeat(begins[:-1], common) + place] == digests[np.repeat(before, common) + place]).all(1)
    breaks = np.append(np.flatnonzero(~same), len(same))
    return np.minimum(breaks[np.searchsorted(breaks, first)] - first, common)


def shard_rows(ids: np.ndarray, digests: np.ndarray, words: np.ndarray, begins: np.ndarray) -> pa.RecordBatch:
    """The nodes of a shard's conversations, which are sorted by turns and then id.

    `digests` and `words` hold the turns of all, those of conversation i from begins[i]
    to begins[i + 1].
    """
    n, sizes = len(ids), np.diff(begins)
    shared = _shared_turns(digests, begins)
    shared[0] = 0
    new = sizes - shared
    # The root opens first; then each conversation closes what it does not share and opens the rest.
    closing = np.concatenate([[0], sizes[:-1]]) - shared
    steps = np.repeat(np.tile([-1, 1], n), np.stack([closing, new], 1).ravel())
    steps = np.concatenate([[1], steps, np.full(sizes[-1] + 1, -1)])
    tree = Parentheses(steps)
    opened = np.flatnonzero(steps == 1)
    closed, depth = tree.close(opened), tree.depth[opened] - 1
    reached = np.cumsum(closing + new)  # the last parenthesis of each conversation

    # Members follow each other from the conversation that opens the node.
    first, last = np.searchsorted(reached, opened), np.searchsorted(reached, closed)
    first[0] = 0
    members = last - first
    smallest = np.minimum.reduceat(np.append(ids, ids[-1]), np.stack([first, last], 1).ravel())[::2]
    turn = begins[first] + depth - 1
    weight = np.where(depth > 0, words[np.maximum(turn, 0)] if len(words) else 0, 0)

    # The node at a depth that a place lies in is the last one opened there.
    order = np.lexsort((opened, depth))
    keys = depth[order] * len(steps) + opened[order]
    node_at = lambda d, place: order[np.searchsorted(keys, d * len(steps) + place, side="right") - 1]
    parent = np.where(depth > 0, node_at(np.maximum(depth - 1, 0), opened), -1)
    children = np.bincount(parent[1:], minlength=len(opened))

    leaf = np.append((steps[:-1] == 1) & (steps[1:] == -1), False)
    leaves = np.concatenate([[0], np.cumsum(leaf)])
    gain = np.zeros(len(steps), np.int64)
    gain[opened] = (members - 1) * weight
    gains = np.concatenate([[0], np.cumsum(gain)])
    n_leaves, saved = leaves[closed + 1] - leaves[opened], gains[closed + 1] - gains[opened]

    # Members without further turns, by the node they end in; equal conversations are neighbours.
    end_of = node_at(sizes, reached)
    cuts = np.flatnonzero(np.diff(end_of, prepend=-1, append=-1))
    ends = {int(end_of[a]): ",".join(map(str, ids[a:b].tolist())) for a, b in zip(cuts, cuts[1:])}

    paths = [node_at(np.arange(sizes[i] + 1), np.full(sizes[i] + 1, reached[i])) for i in (0, n - 1)]
    spine = np.zeros(len(opened), bool)
    names: dict[int, bytes] = {}
    for i, path in zip((0, n - 1), paths):
        spine[path] = True
        so_far = hashlib.md5()
        for d, node in enumerate(path.tolist()):
            if d:
                so_far.update(digests[begins[i] + d - 1].tobytes())
            names[node] = so_far.digest()

    inner = np.flatnonzero(~spine)
    hangs = inner[spine[parent[inner]]]
    below = np.zeros((3, len(opened)), np.int64)
    for row, values in zip(below, (np.ones(len(hangs), np.int64), n_leaves[hangs], saved[hangs])):
        np.add.at(row, parent[hangs], values)

    digest_of = lambda node: hashlib.sha256(ends[node].encode()).hexdigest() if node in ends else NO_ENDS
    columns = {
        "conv_id": smallest[inner], "depth": depth[inner], "parent_conv_id": smallest[parent[inner]], "n_convs": members[inner],
        "n_children": children[inner], "n_leaves": n_leaves[inner], "saved_tokens": saved[inner],
        "ends_sha256": [digest_of(node) for node in inner.tolist()], "parent": [names.get(p) for p in parent[inner].tolist()],
    }
    within = pa.table({f.name: pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(len(inner), f.type) for f in FIELDS})
    on_spines, told = [], set()
    for side, path in zip(("first", "last"), paths):
        for up, node in zip([None, *path.tolist()], path.tolist()):
            counted = node not in told  # a node on both paths brings its part once
            told.add(node)
            on_spines.append({
                "conv_id": int(smallest[node]), "depth": int(depth[node]), "n_convs": int(members[node]) * counted,
                "n_children": int(below[0, node]) * counted, "n_leaves": int(below[1, node]) * counted, "saved_tokens": int(below[2, node]) * counted,
                "parent": names.get(up), "node": names[node], "path": f"{ids[0]} {side}", "words": int(weight[node]),
                "ends": ends.get(node) if counted else None,
            })
    return pa.concat_tables([within, pa.Table.from_pylist(on_spines, FIELDS)]).combine_chunks().to_batches()[0]


def _build(held: list[pa.RecordBatch]) -> pa.RecordBatch:
    table = pa.Table.from_batches(held)
    digests = np.frombuffer(b"".join(table.column("turns").to_pylist()), np.uint64).reshape(-1, DIGEST // 8)
    words = table.column("words").combine_chunks()
    begins = np.concatenate([[0], np.cumsum(words.value_lengths().to_numpy())])
    return shard_rows(table.column("conv").to_numpy(), digests, words.flatten().to_numpy().astype(np.int64), begins)


def _shards(most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Node rows of the sorted conversations of a partition, in shards of about `most` turns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, turns = [], 0
        for batch in batches:
            # Each conversation also counts for one, so that turnless ones fill a shard too.
            sizes = np.cumsum(batch.column("words").value_lengths().to_numpy() + 1)
            start = 0
            while start < len(batch):
                done = sizes[start - 1] if start else 0
                end = max(int(np.searchsorted(sizes, done + most - turns)), start) + 1
                held.append(batch.slice(start, end - start))
                turns += int(sizes[min(end, len(batch)) - 1] - done)
                start = end
                if turns >= most:
                    yield _build(held)
                    held, turns = [], 0
        if held:
            yield _build(held)

    return run


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 for the id lists of each node, which arrive in order, joined by commas."""
    node, so_far = None, None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if row["node"] != node:
                if so_far:
                    done.append((node, so_far.hexdigest()))
                node, so_far = row["node"], hashlib.sha256(row["ends"].encode())
            else:
                so_far.update(b"," + row["ends"].encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], names=["node", "sha"])
    if so_far:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([so_far.hexdigest()])], names=["node", "sha"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each distinct beginning of conversations, from the empty one at the root.

    `turns` has `conv_id`, `turn`, `role` and `text`.  A conversation's turns are ordered
    by `turn`, a null first, and equal ones in a fixed order; a null role or text is empty.  Ids in
    `conversations` without turns belong to the root alone; rows without id are left out.

    A node is named by its smallest member, `conv_id`, and its `depth` in turns.  It has
    `parent_conv_id`, `n_convs` members, `n_children`, `n_leaves` childless nodes in its
    subtree, and `saved_tokens`: the words that need not be repeated if each turn of the
    subtree is read once instead of once for each member.  `ends_sha256` is the SHA-256 of
    the ascending ids of the members that end there, joined by commas.

    Texts are reduced to digests where they are read.  A task holds a shard of about
    SHARD_TURNS turns, and whole conversations at 24 bytes a turn.
    """
    spark, folder = turns.sparkSession, work_dir(turns.sparkSession, "conversation_trie")

    def save(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    known = turns.where("conv_id is not null")
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    # The length keeps role and text apart wherever the one ends.
    said = F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text).cast("binary"))
    turn = F.struct(F.col("turn"), said.alias("said"), F.regexp_count(text, F.lit(WORD)).alias("words"))
    whole = known.select(F.col("conv_id").cast("long").alias("conv"), turn.alias("turn"))
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv"), F.lit(None).cast(whole.schema["turn"].dataType).alias("turn"))
        whole = whole.unionByName(ids)
    whole = whole.groupBy("conv").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    whole = whole.select("conv", F.unhex(F.array_join("turns.said", "")).alias("turns"), F.col("turns.words").alias("words"))
    # Equal conversations may fill several shards; their ids keep the order.
    made = save(whole.repartitionByRange("turns", "conv").sortWithinPartitions("turns", "conv").mapInArrow(_shards(SHARD_TURNS), ROWS), "shards")

    inner, spines = made.where("path is null"), made.where("path is not null")
    parts = spines.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"), F.min("path").alias("owner"),
        F.sum("n_convs").alias("n_convs"), F.sum("n_children").alias("others"), F.sum("n_leaves").alias("leaves"),
        F.sum("saved_tokens").alias("saved"), F.min("words").alias("words"),
    )
    parts = save(parts, "spines")
    below = parts.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("spine_children"))
    parts = parts.join(below, "node", "left").withColumn("n_children", F.col("others") + F.coalesce("spine_children", F.lit(0)))
    own = F.struct(
        (F.col("leaves") + (F.col("n_children") == 0).cast("long")).alias("leaves"), (F.col("saved") + (F.col("n_convs") - 1) * F.col("words")).alias("saved")
    )
    # Each node counts on one of its paths, for all that stand above it there.
    placed = spines.select("node", "path", "depth").join(parts.select("node", "owner", own.alias("own")), "node")
    upwards = Window.partitionBy("path").orderBy(F.desc("depth"))
    here = lambda c: F.sum(F.when(F.col("path") == F.col("owner"), F.col(f"own.{c}")).otherwise(0)).over(upwards).alias(c)
    totals = placed.select("node", here("leaves"), here("saved")).groupBy("node").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    lists = spines.where("ends is not null").select("node", "ends", F.substring_index("ends", ",", 1).cast("long").alias("first"))
    ends = lists.repartition("node").sortWithinPartitions("node", "first").select("node", "ends").mapInArrow(_digest_ends, "node binary, sha string")

    names = parts.select(F.col("node").alias("parent"), F.col("conv_id").alias("of_parent"))
    merged = parts.drop("leaves", "saved").join(totals, "node").join(ends, "node", "left").join(names, "parent", "left")
    merged = merged.select(
        "conv_id", "depth", F.col("of_parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("sha", F.lit(NO_ENDS)).alias("ends_sha256"),
    )
    hanging = inner.where("parent is not null").join(names, "parent").withColumn("parent_conv_id", F.col("of_parent"))
    return merged.unionByName(hanging.select(*merged.columns)).unionByName(inner.where("parent is null").select(*merged.columns))
