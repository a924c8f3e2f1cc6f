"""Hard negatives against a full scan."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse.llm import hard_negatives


def full_scan(whole, labels, anchors):
    want = set()
    for a in anchors:
        scores, ids = whole @ whole[a], np.arange(len(whole))
        order = [int(i) for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fit = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            want |= {(a, p, place, i, int(scores[p]), int(scores[i])) for place, i in enumerate(fit[:3], 1)}
    return want


@pytest.mark.parametrize("size", [0.2, 1e5])
def test_equals_a_full_scan(spark, monkeypatch, size):
    """Also for vectors too long for exact floating-point sums; with a tight group, ties and zeros."""
    for name, value in {"BLOCK": 90, "WINDOW": 8, "ANCHORS": 7}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    rng = np.random.default_rng(8)
    vectors = rng.normal(0, size, (420, 12))
    vectors[:140] = vectors[0] + rng.normal(0, size / 20, (140, 12))
    vectors[140:150], vectors[150:170] = 0, vectors[171]
    labels = rng.integers(0, 4, 420).tolist()
    rows = [(i, v.tolist(), label, 1.0) for i, (v, label) in enumerate(zip(vectors, labels))]
    odd = [(1000, None, 1), (1050, [], 1), (1002, [None] * 12, 1), (1003, [float("nan")] * 12, 1), (1004, [1.0] * 12, None), (None, [1.0] * 12, 1)]
    table = spark.createDataFrame(rows + [(*r, 2.0) for r in odd] + rows[:3], "vec_id long, embedding array<double>, label int, score double")
    got = hard_negatives.mine(table.repartition(3), F.col("vec_id") % 10 == 0).collect()
    want = full_scan(np.floor(vectors * 256).astype(int), labels, range(0, 420, 10))
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 100


def test_bounds_hold_every_score():
    import pyarrow as pa

    rng = np.random.default_rng(1)
    vectors = rng.integers(-50, 50, (600, 5))
    directions = rng.normal(0, 1, (4, 5))
    directions /= np.sqrt((directions**2).sum(1))[:, None]
    norms, angles = hard_negatives.angles_to(vectors, directions)
    order = np.argsort(angles[:, 0])
    columns = {"id": order, "label": [0] * 600, "vector": list(vectors[order]), "angles": list(angles[order]), "norm": norms[order]}
    block = hard_negatives.Block(pa.table(columns))
    low, high = block.bounds(angles, norms)
    scores = vectors @ vectors[order].T
    assert (low[:, block.window] <= scores).all() and (scores <= high[:, block.window]).all()
    assert (high < np.outer(norms, block.long) - 1).mean() > 0.5  # and say more than the norms alone


def test_nothing_to_mine(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.mine(empty, F.col("vec_id") % 50 == 0).count() == 0
    alone = spark.createDataFrame([(50, [1.0], 1), (51, [1.0], 2)], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.mine(alone, F.col("vec_id") % 50 == 0).count() == 0
