import random
import re

import pytest

from reelhouse.llm import near_duplicates
from reelhouse.llm.components import connected_components


def shingles(text):
    words = re.findall("[a-z0-9]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block", [1024, 8])
def test_classes_and_links_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", block)
    rng = random.Random(4)
    words = [f"w{i}" for i in range(2000)]
    texts = [None, "", "!!!", "two words", "Two, words"]
    for copies in (1, 2, 5, 30, 3):
        base = [rng.choice(words) for _ in range(80)]
        for _ in range(copies):
            changed = list(base)
            for _ in range(rng.choice([0, 1, 2, 4])):
                changed[rng.randrange(80)] = rng.choice(words)
            texts.append(" ".join(changed))
    sets, links, root = [shingles(t) for t in texts], [0] * len(texts), [*range(len(texts))]

    def find(x):
        return x if root[x] == x else find(root[x])

    for a in range(len(texts)):
        for b in range(a + 1, len(texts)):
            if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                links[a], links[b] = links[a] + 1, links[b] + 1
                low, high = sorted((find(a), find(b)))
                root[high] = low
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, links int")
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.find_near_duplicates(docs).collect()}
    assert got == {i: (find(i), links[i]) for i in range(len(texts))}
    kept = near_duplicates.keep_one_of_each(docs)
    assert {r.doc_id for r in kept.collect()} == {find(i) for i in range(len(texts))}


def test_one_stays_where_rows_and_ids_repeat(spark):
    one, two = " ".join("abcdefghij"), " ".join("klmnopqrst")
    rows = [(1, one), (1, one), (2, two), (1, two), (3, one), (4, None), (4, None), (None, "x y"), (5, "x y")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, repeated int")
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((str(r.doc_id), str(r.text)) for r in kept.collect()) == [("1", one), ("1", two), ("4", "None"), ("None", "x y")]


def test_texts_without_ids_are_linked(spark):
    words = [f"w{i}" for i in range(60)]
    docs = spark.createDataFrame([(None, " ".join(words)), (7, " ".join(words[:-1])), (7, "else")], "doc_id long, text string")
    found = near_duplicates.find_near_duplicates(docs).collect()
    assert sorted((str(r.doc_id), r.class_id, r.n_links) for r in found) == [("7", 7, 0), ("7", 7, 1), ("None", 7, 1)]


def test_near_copies_beyond_ascii(spark):
    rng = random.Random(6)
    chinese = "".join(chr(rng.randrange(0x4E00, 0x9000)) + "，" * (i % 9 == 8) for i in range(200))
    dashed = "\u2014".join(f"é{i}" for i in range(30))
    texts = [chinese, chinese[:-3] + "。", dashed, dashed.replace("\u2014", "\u00a0\u201c"), "，。"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.find_near_duplicates(docs).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == {0: (0, 1), 1: (0, 1), 2: (2, 1), 3: (2, 1), 4: (4, 0)}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.find_near_duplicates(docs).count() == 0
    assert near_duplicates.keep_one_of_each(docs).count() == 0


def test_one_of_each_keeps_all_columns_and_unlike_rows(spark):
    """Columns named like those inside, repeated ids and rows, and rows without words."""
    long = " ".join(f"w{i}" for i in range(60))
    texts = [(1, long), (1, long + " more"), (1, "other text"), (2, "other text"), (2, "alone here"), (2, "alone here"), (None, "other text"),
             (3, "..."), (3, "..."), (4, "..."), (5, None), (5, None), (6, "")]
    names = ["doc_id", "text", "key", "row", "_key", "set_id", "doubtful", "component"]
    docs = spark.createDataFrame([(*t, *(f"{i}" for i in range(6))) for t in texts], "doc_id long, " + ", ".join(f"{n} string" for n in names[1:]))
    kept = near_duplicates.keep_one_of_each(docs.repartition(3))
    assert kept.schema == docs.schema
    got = [tuple(r) for r in kept.collect()]
    assert all(r[2:] == tuple("012345") for r in got)
    rows = sorted(((r[0] or 0, r[1] or "") for r in got))
    assert rows[1][1] in (long, long + " more") and rows[:1] + rows[2:] == [
        (0, "other text"), (2, "alone here"), (3, "..."), (4, "..."), (5, ""), (6, "")]


@pytest.mark.parametrize("broadcast", ["-1", "10MB"])
def test_texts_move_once(spark, broadcast):
    """One exchange takes the rows and one the keys, whatever could be broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        rows = spark.range(10).selectExpr("struct(id, id as text) as key", "struct(id, 'x' as text) as row")
        plan = near_duplicates._parted(rows, rows.select("key"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning") == 2


def test_components_of_a_path(spark, tmp_path):
    places = iter(range(100))

    def save(table):
        path = f"{tmp_path}/{next(places)}"
        table.write.parquet(path)
        return spark.read.parquet(path)

    edges = [(i, i + 1) for i in range(9)] + [(20, 21), (30, 30)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), save)
    assert {r.node: r.component for r in found.collect()} == {**dict.fromkeys(range(10), 0), 20: 20, 21: 20}


def test_pruning_keeps_pairs_at_the_threshold():
    import numpy as np

    needed = near_duplicates.least_matches(0.8)
    matches = np.random.default_rng(1).random((20_000, near_duplicates.VALUES)) < 0.8
    reached = np.cumsum(matches, 1)[:, near_duplicates.STEP - 1 :: near_duplicates.STEP]
    assert (reached >= needed).all(1).mean() > 0.995
