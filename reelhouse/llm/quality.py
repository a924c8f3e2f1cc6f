"""Document quality by attention-based multiple-instance learning.

Only whole documents are labelled, though often a few passages decide.  So every
passage is encoded by itself, gated attention learns from the document labels which
passages matter, and the document's score is that of its weighted passages.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from reelhouse.llm import word_arrays
from reelhouse.llm.batches import filter_texts, map_texts
from reelhouse.llm.gradient import Adam
from reelhouse.llm.samples import LONGEST_TEXT, labelled_texts

PASSAGE_WORDS = 64
ACCEPT_FROM = 0.7
# Each punctuation mark is a class of its own, as are the kinds of letters and blanks.
CLASSES = np.full(256, 4, np.int64)
CLASSES[97:123], CLASSES[65:91], CLASSES[48:58] = 0, 1, 2
CLASSES[128:] = 3
MARKS = [c for c in range(33, 127) if not word_arrays.IN_WORD[c]]
CLASSES[MARKS] = np.arange(len(MARKS)) + 6
CLASSES[10] = 5
N_CLASSES = len(MARKS) + 6


def passages(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of PASSAGE_WORDS words, and where each text's begin.

    They say which characters a passage is made of, how long its words are, and how
    much of it repeats.  A text without any word is one passage.
    """
    raw, begins = word_arrays.as_bytes(texts)
    starts, ends = word_arrays.spans(raw)
    words = word_arrays.hashes(raw, starts, ends)
    first = np.searchsorted(starts, begins)
    counts = np.maximum(-(-np.diff(first) // PASSAGE_WORDS), 1)
    bag = np.concatenate([[0], np.cumsum(counts)])
    # The passage of each word, and of each byte: that of the last word begun before it.
    text_of = np.repeat(np.arange(len(texts)), np.diff(first))
    of_word = bag[text_of] + (np.arange(len(words)) - first[text_of]) // PASSAGE_WORDS
    opens = np.zeros(len(raw), np.int64)
    opens[begins[:-1]] = 1
    new = np.flatnonzero(np.diff(of_word, prepend=-1) & (np.diff(text_of, prepend=-1) == 0))
    opens[starts[new]] = 1
    of_byte = np.cumsum(opens) - 1

    n = bag[-1]
    made_of = np.bincount(of_byte * N_CLASSES + CLASSES[raw], minlength=n * N_CLASSES).reshape(n, N_CLASSES)
    made_of = made_of / np.maximum(made_of.sum(1, keepdims=True), 1)
    size = np.bincount(of_word, minlength=n)
    some = np.maximum(size, 1)

    def share_new(values: np.ndarray) -> np.ndarray:
        keys = word_arrays.mix(values ^ word_arrays.mix(of_word.astype(np.uint64)))
        return np.bincount(of_word[np.unique(keys, return_index=True)[1]], minlength=n) / some

    following = np.roll(words, -1)
    again = np.bincount(of_word[words == following], minlength=n) / some
    length = np.bincount(of_word, ends - starts, minlength=n) / some / 10
    pairs = words * np.uint64(3) + following
    others = np.column_stack([share_new(words), share_new(pairs), again, length, size / PASSAGE_WORDS])
    return np.hstack([np.sqrt(made_of), others]), bag


class AttentionModel:
    """Passage encoder, gated attention and classifier, trained by gradient descent."""

    def __init__(self, features: int, encoded: int = 16, attention: int = 8, seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape)
        self.mean, self.spread = np.zeros(features), np.ones(features)
        self.weights = {
            "encode": draw(features, encoded), "offset": np.zeros(encoded),
            "look": draw(encoded, attention), "gate": draw(encoded, attention), "attend": draw(attention),
            "judge": draw(encoded), "bias": np.zeros(1),
        }

    def _forward(self, x: np.ndarray, bag: np.ndarray) -> dict[str, np.ndarray]:
        w, of = self.weights, np.repeat(np.arange(len(bag) - 1), np.diff(bag))
        coded = np.tanh(x @ w["encode"] + w["offset"])
        looked, gated = np.tanh(coded @ w["look"]), 1 / (1 + np.exp(-coded @ w["gate"]))
        weight = np.exp((looked * gated) @ w["attend"])
        weight /= np.add.reduceat(weight, bag[:-1])[of]
        whole = np.add.reduceat(coded * weight[:, None], bag[:-1])
        chance = 1 / (1 + np.exp(-np.clip(whole @ w["judge"] + w["bias"], -50, 50)))
        return {"of": of, "coded": coded, "looked": looked, "gated": gated, "weight": weight, "whole": whole, "chance": chance}

    def score(self, x: np.ndarray, bag: np.ndarray) -> np.ndarray:
        return self._forward((x - self.mean) / self.spread, bag)["chance"]

    def _gradients(self, x: np.ndarray, bag: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.weights, self._forward(x, bag)
        coded, looked, gated, weight = f["coded"], f["looked"], f["gated"], f["weight"]
        wrong = (f["chance"] - labels) / len(labels)
        back = (wrong[:, None] * w["judge"])[f["of"]]
        use = (coded * back).sum(1)
        attended = weight * (use - np.add.reduceat(weight * use, bag[:-1])[f["of"]])
        to_look = attended[:, None] * w["attend"] * gated * (1 - looked**2)
        to_gate = attended[:, None] * w["attend"] * looked * gated * (1 - gated)
        to_code = (weight[:, None] * back + to_look @ w["look"].T + to_gate @ w["gate"].T) * (1 - coded**2)
        return {
            "encode": x.T @ to_code, "offset": to_code.sum(0), "look": coded.T @ to_look, "gate": coded.T @ to_gate,
            "attend": (looked * gated).T @ attended, "judge": f["whole"].T @ wrong, "bias": wrong.sum(keepdims=True),
        }

    def fit(self, x: np.ndarray, bag: np.ndarray, labels: np.ndarray, steps: int = 300, rate: float = 0.02) -> None:
        self.mean, self.spread = x.mean(0), x.std(0) + 0.02
        x = (x - self.mean) / self.spread
        adam = Adam(self.weights, rate)
        for _ in range(steps):
            adam.step(self._gradients(x, bag, labels))


def fit(sample: list[tuple[str, object]]) -> AttentionModel | None:
    """A model from texts labelled 0 or 1; none without examples of both."""
    sample = [(text, int(label)) for text, label in sample if label in (0, 1)]
    if len({label for _, label in sample}) < 2:
        return None
    x, bag = passages([text for text, _ in sample])
    model = AttentionModel(x.shape[1])
    model.fit(x, bag, np.array([label for _, label in sample]))
    return model


def scores(model: AttentionModel | None, texts: list[str | None]) -> np.ndarray:
    """Scores of whole texts: 0 for null and empty ones, 1 for the others without a model."""
    score = model.score(*passages([t or "" for t in texts])) if model else np.ones(len(texts))
    return np.where([bool(t) for t in texts], score, 0.0)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    per_label: int = 1500,
    accept_from: float = ACCEPT_FROM,
    id_column: str = "doc_id",
    text_column: str = "text",
    longest: int = LONGEST_TEXT,
) -> DataFrame:
    """The quality of every whole text, learned from labelled documents.

    `labels` holds ids and `label`, 1 for good and 0 for bad; at most `per_label`
    texts of each, of up to `longest` characters, are used.  Returns the id, `score` from 0 to 1 and `predicted`, 1
    from `accept_from` on.  A null or empty text scores 0.  Without examples of both
    labels nothing can be told apart, and every other text scores 1.
    """
    model = fit(labelled_texts(docs, labels, per_label, id_column, text_column, longest))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(texts: list[str | None]) -> dict:
        score = scores(shared.value, texts)
        return {"score": score, "predicted": (score >= accept_from).astype(np.int32)}

    return map_texts(docs, id_column, text_column, work, "score double, predicted int")


def keep_good(
    docs: DataFrame,
    labels: DataFrame,
    per_label: int = 1500,
    accept_from: float = ACCEPT_FROM,
    id_column: str = "doc_id",
    text_column: str = "text",
    longest: int = LONGEST_TEXT,
) -> DataFrame:
    """The documents that `score_quality` accepts, with all their columns."""
    model = fit(labelled_texts(docs, labels, per_label, id_column, text_column, longest))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return filter_texts(docs, text_column, lambda texts: scores(shared.value, texts) >= accept_from)
