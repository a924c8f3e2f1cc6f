"""The named text jobs and the corpus pipeline over whole small tables."""

from __future__ import annotations

import re
import zlib

import pytest

import corpus_pipeline
from reelhouse.llm import benchmark_leaks, jobs
from tests.conftest import data_dir


@pytest.mark.parametrize("job, folds, kept_out, columns", [
    (jobs.score_quality, 4, 2, ["doc_id", "held_out", "score", "predicted"]),
    (jobs.score_toxicity, 5, 0, ["doc_id", "held_out", "score", "predicted"]),
    (jobs.identify_languages, 3, 1, ["doc_id", "held_out", "lang_pred", "score"]),
])
def test_classifiers_mark_what_they_did_not_learn_from(spark, job, folds, kept_out, columns):
    folder = data_dir("sf0.001")
    found = job(spark, folder)
    assert found.columns == columns
    rows = found.collect()
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").collect())
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == kept_out) and 0 <= r.score <= 1 for r in rows)


def test_pipeline_from_end_to_end(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before, table = {r.doc_id: r for r in docs.collect()}, docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, table, folder)
        assert kept.columns == docs.columns, name
        assert {r.doc_id for r in kept.collect()} <= {r.doc_id for r in table.collect()}, name
        table = kept
    last = {r.doc_id: r.text for r in table.collect()}
    assert 0 < len(last) < len(before)
    assert not any("@" in t and re.search(r"[a-z]@[a-z]+\.[a-z]", t) for t in last.values())
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == last.keys()


def test_verbatim_leaks_equal_a_plain_search(spark):
    """Every benchmark item found word for word in a document is among the leaks."""
    folder = data_dir("sf0.01")
    docs, items = (spark.read.parquet(f"{folder}/{n}.parquet") for n in ("documents", "benchmark"))
    plain = lambda t: " " + " ".join(re.findall(r"\w+", (t or "").lower())) + " "
    texts, questions = ({r[0]: plain(r.text) for r in t.collect()} for t in (docs, items))
    want = {(d, i) for d, t in texts.items() for i, q in questions.items() if q.strip() and q in t}
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks.find_leaks(docs, items).collect()}
    assert want and want <= found
    kept = {r.doc_id for r in benchmark_leaks.remove_leaks(docs, items).collect()}
    assert kept == texts.keys() - {d for d, _ in found}


def test_removing_leaks_keeps_columns_of_any_name(spark):
    names = ["key", "row", "_key", "doc", "item"]
    docs = spark.createDataFrame([(1, "nothing to see", *names)], "doc_id long, text string, " + ", ".join(f"{n} string" for n in names))
    items = spark.createDataFrame([(1, "what is the capital of this land")], "item_id long, text string")
    assert benchmark_leaks.remove_leaks(docs, items).collect() == [(1, "nothing to see", *names)]
