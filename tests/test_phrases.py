"""Phrase search against a scan of all texts, and what it reads of its index."""

from __future__ import annotations

import re

import pytest

from reelhouse import catalog
from reelhouse.plans import phrases
from reelhouse.sources.tables import RentalSource
from tests.conftest import data_dir


def words_of(*texts):
    return re.findall(r"[^\W_]+", " ".join((t or "").lower() for t in texts))


def test_stop_words_keep_their_place(spark, scratch_dir):
    # Titles and texts made up for the test.
    texts = [
        (1, "Raven", "hides a pylon"), (2, "A raven", "hides old pylon; raven hides the pylon"), (3, "Raven hides", "pylon"),
        (4, "pylon pylon", "pylon"), (5, "The", None), (6, "", "Hides."),
    ]
    asked = ["raven hides the pylon", "The RAVEN, hides!", "pylon pylon", "the", "", "absent pylon", "raven hides the pylon"]

    class Films:
        def __init__(self):
            self.spark, self.film = spark, spark.createDataFrame(texts, "film_id long, title string, description string")

    rows = phrases.phrase_search(Films(), scratch_dir, asked).collect()
    assert {(r.phrase, r.film_id): r.positions for r in rows} == {
        ("raven hides the pylon", 1): [1], ("raven hides the pylon", 2): [2, 6], ("The RAVEN, hides!", 1): [1],
        ("The RAVEN, hides!", 2): [2, 6], ("The RAVEN, hides!", 3): [1], ("pylon pylon", 4): [1, 2],
    }
    assert phrases.phrase_search(Films(), scratch_dir, []).collect() == []


def test_later_searches_read_only_their_words(spark, scratch_dir):
    folder = data_dir("sf0.001")
    catalog.phrase_search(spark, folder, index=scratch_dir)
    title = RentalSource(spark, folder).film.orderBy("film_id").first().title
    found = catalog.phrase_search(spark, folder, [title], index=scratch_dir)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "description" not in plan and "PartitionFilters: [part" in plan
    assert found.count() > 0


def most_rows(plan):
    """The most rows that any step of an executed plan gave out."""
    inner = [getattr(plan, name)() for name in ("executedPlan", "plan") if plan.getClass().getSimpleName() in STAGES[name]]
    below = inner or [plan.children().apply(i) for i in range(plan.children().size())]
    own = plan.metrics().get("numOutputRows")
    return max([own.get().value() if own.isDefined() else 0, *map(most_rows, below)])


STAGES = {"executedPlan": {"AdaptiveSparkPlanExec"}, "plan": {"ShuffleQueryStageExec", "BroadcastQueryStageExec"}}


def test_phrases_that_share_words_do_not_multiply(spark, scratch_dir):
    # Every title of three out of eight words made up for the test.
    titles = [f"w{a} w{b} w{c}" for a in range(8) for b in range(8) for c in range(8)]

    class Films:
        def __init__(self):
            self.spark, self.film = spark, spark.createDataFrame([(i, t, None) for i, t in enumerate(titles)], "film_id long, title string, description string")

    found = phrases.phrase_search(Films(), scratch_dir)
    assert sorted((r.phrase, r.film_id, r.positions) for r in found.collect()) == sorted((t, i, [1]) for i, t in enumerate(titles))
    assert most_rows(found._jdf.queryExecution().executedPlan()) < 20 * len(titles)
