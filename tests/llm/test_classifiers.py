"""Training texts are made up from random syllables for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from reelhouse.llm import jobs, language_id, quality, samples, toxicity


def words(rng, syllables, n):
    return ["".join(rng.choice(syllables) for _ in range(rng.randint(1, 3))) for _ in range(n)]


def held_out_accuracy(docs, labels, scored, column="label"):
    joined = scored.join(labels, "doc_id").where(samples.fold("doc_id", 4) == 2)
    return joined.agg(F.avg((F.col(column) == F.col("predicted")).cast("int"))).first()[0]


def test_quality_learns_from_document_labels(spark):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        text = words(rng, ["an", "the", "re", "on"], rng.randint(40, 300))
        if i % 2:
            at = rng.randrange(len(text) // 2)
            text[at : at + 40] = [text[at]] * 40
        rows.append((i, " ".join(text), 1 - i % 2))
    rows += [(1000, None, None), (1001, "", 1), (1002, "!!!", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    labels = docs.select("doc_id", "label")
    scored = quality.score_quality(docs, labels.where(samples.fold("doc_id", 4) != 2))
    assert held_out_accuracy(docs, labels, scored) > 0.9
    scores = {r.doc_id: r.score for r in scored.collect()}
    assert len(scores) == len(rows) and scores[1000] == scores[1001] == 0 and all(0 <= s <= 1 for s in scores.values())
    kept = quality.keep_good(docs, labels.where(samples.fold("doc_id", 4) != 2))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, s in scores.items() if s >= 0.7}


def test_toxicity_finds_unseen_forms_in_long_texts(spark):
    rng = random.Random(5)
    rows = []
    for i in range(300):
        text = words(rng, ["an", "the", "re", "on", "ta"], rng.randint(20, 200))
        if i % 3 == 0:
            for _ in range(3):
                text[rng.randrange(len(text))] = "vequ" + "".join(words(rng, ["mo", "ta", "li", "no"], 1))
        rows.append((i, " ".join(text), int(i % 3 == 0)))
    rows += [(1000, None, None), (1001, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    labels = docs.select("doc_id", "label")
    scored = toxicity.score_toxicity(docs, labels.where(samples.fold("doc_id", 4) != 2))
    assert held_out_accuracy(docs, labels, scored) > 0.95
    assert {r.score for r in scored.where("doc_id >= 1000").collect()} == {0.0}


def test_classifiers_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, label int")
    assert {r.doc_id: r.predicted for r in quality.score_quality(docs, none).collect()} == {1: 1, 2: 0}
    assert {r.predicted for r in toxicity.score_toxicity(docs, none).collect()} == {0}
    pieces = jobs.byte_bpe_file().replace("byte_bpe_50k.json", "piece_bpe_32k.model")
    found = language_id.identify_languages(docs, none.select("doc_id", F.col("label").cast("string")), pieces)
    assert {r.lang_pred for r in found.collect()} == {"und"}


def test_samples_take_the_least_hashes_of_texts_short_enough(spark):
    rows = [(i, "x" * (i % 40), "common" if i % 9 else "rare") for i in range(3000)]
    docs = spark.createDataFrame(rows + rows[:50] + [(None, "x", "rare"), (4000, None, "rare"), (4001, "x", None)], "doc_id long, text string, label string")
    hashed = {r.doc_id: r.h for r in docs.select("doc_id", F.xxhash64("doc_id").alias("h")).collect()}
    got = samples.labelled_texts(docs, docs.select("doc_id", "label"), 500, longest=30)
    for label, most in (("common", 500), ("rare", 500)):
        fit = sorted((i for i, t, name in rows if name == label and 1 <= len(t) <= 30), key=hashed.get)[:most]
        assert sorted(len(t) for t, name in got if name == label) == sorted(i % 40 for i in fit)
    with pytest.raises(ValueError, match="longer than 5"):
        samples.labelled_texts(docs.where("length(text) > 9"), docs.select("doc_id", "label"), 500, longest=5)


def test_gradients_match_differences():
    import numpy as np

    model = toxicity.RecurrentModel.new()
    model.weights = {k: v.astype(float) for k, v in model.weights.items()}
    features = toxicity.word_features(["hello", "world", "the", "some", "word"])
    places = np.random.default_rng(0).integers(0, 6, (7, toxicity.WINDOW))
    target = np.array([1, 0, 1, 0, 0, 1, 0])

    def loss():
        chance, _ = model.read(model.enter(model.embed(features)), places)
        return -(target * np.log(chance) + (1 - target) * np.log(1 - chance)).mean()

    gradients = model.gradients(features, places, target, np.ones(7))
    for name, weights in model.weights.items():
        at = np.unravel_index(np.abs(gradients[name]).argmax(), weights.shape)
        old, step = weights[at], 1e-2
        weights[at] = old + step
        above = loss()
        weights[at] = old - step
        slope = (above - loss()) / (2 * step)
        weights[at] = old
        assert slope == pytest.approx(gradients[name][at], rel=0.05, abs=1e-4)


def test_language_of_held_out_texts(spark):
    rng = random.Random(6)
    kinds = {"xx": ["ver", "ung", "sch", "ein"], "yy": ["tion", "eau", "que", "les"]}
    rows = [(i, " ".join(words(rng, kinds[k], 12)), k) for i in range(120) for k in [("xx", "yy")[i % 2]]]
    rows += [(1000, None, None), (1001, "123 ...", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = docs.where(samples.fold("doc_id", 4) != 2).select("doc_id", F.col("lang").alias("label"))
    pieces = jobs.byte_bpe_file().replace("byte_bpe_50k.json", "piece_bpe_32k.model")
    found = {r.doc_id: r for r in language_id.identify_languages(docs, labels, pieces).collect()}
    assert all(found[i].lang_pred == k for i, _, k in rows[:120])
    assert found[1000].lang_pred == found[1001].lang_pred == "und"


def test_forward_sums_all_segmentations():
    import numpy as np

    pieces = {"▁a": 0, "b": 1, "▁ab": 2, "▁": 3, "a": 4}
    chances = np.array([[0.2], [0.3], [0.1], [0.05], [0.15], [0.01], [0.0]])
    ((_, ids),) = language_id.lattices(pieces, ["ab"])
    assert np.exp(language_id.forward(chances, ids)[-1][0, 0]) == pytest.approx(0.1 + 0.2 * 0.3 + 0.05 * 0.15 * 0.3)


def test_long_words_and_pieces_are_summed_whole():
    import numpy as np

    word = "abcabcabcabcabcabcabcabca"
    pieces = {p: i for i, p in enumerate(["▁", "a", "b", "c", "ab", "bca", "abcabcabcabc", "▁abc"])}
    chances = np.random.default_rng(5).uniform(0.01, 0.2, (len(pieces) + 2, 2))
    chances[-1] = 0

    def every_way(text):
        """The probability of a text, by trying every first piece."""
        if text not in known:
            known[text] = sum(chances[i] * every_way(text[len(p):]) for p, i in pieces.items() if text.startswith(p))
        return known[text]

    known = {"": np.ones(2)}
    models = language_id.LanguageModels(pieces, ["xx", "yy"], chances)
    assert len(word) == 25
    assert models.word_scores([word])[0] == pytest.approx(np.log(every_way("▁" + word)), rel=1e-5)
    # Floating-point numbers end at about exp(-745).
    (long,) = models.word_scores([word * 400])
    assert np.isfinite(long).all() and (long < -745).all()


def test_fitting_counts_pieces_by_their_share():
    # One round of fitting from even chances: "ab" is "▁ a b", "▁ ab" or "▁ab", by hand.
    pieces = {"▁": 0, "a": 1, "b": 2, "ab": 3, "▁ab": 4}
    model = language_id.fit(pieces, [("ab", "xx")] * 3, rounds=1)
    even = 1 / 7
    ways = {(0, 1, 2): even**3, (0, 3): even**2, (4,): even}
    counts = [language_id.SMOOTHING + 3 * sum(w for ids, w in ways.items() if i in ids) / sum(ways.values()) for i in range(6)]
    assert model.chances[:6, 0] == pytest.approx([c / sum(counts) for c in counts])
