"""Exact copies against a plain comparison of all texts."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reelhouse.llm.exact_copies import find_exact_copies

TEXTS = ["a b", "ab", " a\tb\r\n", "ba", "", None, " \v\f ", "a b", "é b", "éb", "x" * 300_000, "x" * 299_999 + " x", "AB"]


def expected(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub("[ \t-\r]", "", text or "")].append((-len(text or ""), i is not None, i))
    out = []
    for i, text in rows:
        plain = re.sub("[ \t-\r]", "", text or "")
        members = groups[plain]
        own = (-len(text or ""), i is not None, i)
        best = min(members, key=lambda m: (m[0], m[1], m[2] or 0))
        out.append((i, best[2], len(members), own == best, hashlib.sha256(plain.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("content_hash", [F.md5, lambda text: F.md5(F.length(text).cast("string"))])
def test_equals_plain_comparison(spark, content_hash):
    """Also with a hash that many different texts share."""
    rows = [(100 - i, t) for i, t in enumerate(TEXTS)] + [(i, "a b") for i in range(40)] + [(7, "a b"), (None, "ba"), (None, "q")]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, hash string, id int").repartition(5)
    got = find_exact_copies(table, content_hash=content_hash)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected(rows), key=repr)


def test_nothing_to_compare(spark):
    assert find_exact_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
