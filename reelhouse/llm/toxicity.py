"""Toxicity by a bidirectional gated recurrent network over windows of words.

A word enters with two inputs: the mean embedding of its character n-grams, which
also covers inflected and unseen forms, and an embedding of the whole word.  The
network reads windows of WINDOW words, each overlapping half of the next, and pools
its states by attention.  A document is as toxic as its most toxic window, so the
labels of documents teach the windows: each round trains on those windows that score
highest so far.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame

from reelhouse.llm import word_arrays
from reelhouse.llm.batches import map_texts
from reelhouse.llm.gradient import Adam
from reelhouse.llm.samples import LONGEST_TEXT, labelled_texts

WORD = re.compile(r"[^\W_]{1,40}")
WINDOW, STRIDE = 32, 16
UNITS = 8
CHARACTER_SIZE, WORD_SIZE = 12, 6
GRAMS = (3, 4)
BUCKETS = 1 << 13
REMEMBERED = 400_000
# Windows a toxic and a clean document teach by, round for round.  At first nearly all:
# what toxic documents share stands out before any window can be told from another.
TAUGHT = ((100, 100), (8, 20), (4, 10), (2, 6), (1, 6))
TOGETHER = 4096


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word its hash bucket, and the buckets of its character n-grams.

    The n-grams of all words form one array; the third array says where each word's
    begin.  Words are bracketed, so that n-grams tell beginnings and ends.
    """
    raw = [b"<<" + w.encode("utf-8", "replace") + b">" for w in words]
    letters = np.frombuffer(b"".join(raw), np.uint8).astype(np.uint64)
    sizes = np.fromiter(map(len, raw), np.int64)
    word_of = np.repeat(np.arange(len(words)), sizes)
    ids, owners = [], []
    for n in GRAMS:
        code = np.full(max(len(letters) - n + 1, 0), n, np.uint64)
        for k in range(n):
            code = code * np.uint64(257) + letters[k : k + len(code)]
        whole = word_of[: len(code)] == word_of[n - 1 :]
        ids.append((word_arrays.mix(code[whole]) % np.uint64(BUCKETS)).astype(np.int64))
        owners.append(word_of[: len(code)][whole])
    order = np.argsort(np.concatenate(owners), kind="stable")
    owner, grams = np.concatenate(owners)[order], np.concatenate(ids)[order]
    place = np.arange(len(letters)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    code = np.bincount(word_of, (letters * (place + 1).astype(np.uint64) * (letters + np.uint64(31))).astype(float))
    return word_arrays.mix(code.astype(np.uint64)).astype(np.int64) % BUCKETS, grams, np.searchsorted(owner, np.arange(len(words)))


def windows(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of every window, and the text it belongs to; texts follow each other.

    Every text has a window; the last one begins early enough to be full.
    """
    many = np.maximum(-(-(counts - WINDOW) // STRIDE), 0) + 1
    text = np.repeat(np.arange(len(counts)), many)
    step = np.arange(len(text)) - np.repeat(np.cumsum(many) - many, many)
    start = np.minimum(step * STRIDE, np.maximum(counts[text] - WINDOW, 0))
    return start + (np.cumsum(counts) - counts)[text], text


class RecurrentModel:
    """The network's weights, with the inputs of the words met so far."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = weights
        self.rows: dict[str, int] = {}
        self.inputs = np.zeros((1, 2, 3 * UNITS), np.float32)

    def __getstate__(self):
        return {"weights": self.weights}

    def __setstate__(self, state):
        self.__init__(**state)

    @classmethod
    def new(cls, seed: int = 11) -> RecurrentModel:
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        size = CHARACTER_SIZE + WORD_SIZE
        return cls({
            "characters": draw(BUCKETS, CHARACTER_SIZE, scale=0.03), "words": draw(BUCKETS, WORD_SIZE, scale=0.01),
            "enter": draw(size, 6 * UNITS, scale=size**-0.5), "shift": np.zeros(6 * UNITS, np.float32),
            "recur": draw(2, UNITS, 3 * UNITS, scale=UNITS**-0.5),
            "look": draw(2 * UNITS, UNITS, scale=0.3), "attend": draw(UNITS, scale=0.3),
            "judge": draw(2 * UNITS, scale=0.3), "bias": np.zeros(1, np.float32),
        })

    def embed(self, features: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
        word, grams, begins = features
        counts = np.diff(begins, append=len(grams))
        characters = np.add.reduceat(self.weights["characters"][grams], begins) / counts[:, None]
        return np.hstack([characters.astype(np.float32), self.weights["words"][word]])

    def enter(self, embedded: np.ndarray) -> np.ndarray:
        """What each word adds to the gates of both directions; row 0 is the empty place."""
        made = (embedded @ self.weights["enter"] + self.weights["shift"]).reshape(-1, 2, 3 * UNITS)
        return np.concatenate([np.zeros((1, 2, 3 * UNITS), np.float32), made])

    def read(self, inputs: np.ndarray, places: np.ndarray, keep: bool = False) -> tuple[np.ndarray, dict]:
        """Chance of toxicity of each window, a row of `places` in `inputs`."""
        w, n = self.weights, len(places)
        state = np.zeros((2, n, UNITS), np.float32)
        states, steps = np.zeros((WINDOW, n, 2 * UNITS), np.float32), []
        for t in range(WINDOW):
            given = np.stack([inputs[places[:, t], 0], inputs[places[:, -1 - t], 1]])
            own = state @ w["recur"]
            gates = sigmoid(given[..., : 2 * UNITS] + own[..., : 2 * UNITS])
            renew, recall = gates[..., :UNITS], gates[..., UNITS:]
            fresh = np.tanh(given[..., 2 * UNITS :] + recall * own[..., 2 * UNITS :])
            if keep:
                steps.append((state, own, renew, recall, fresh))
            state = state + renew * (fresh - state)
            states[t, :, :UNITS], states[-1 - t, :, UNITS:] = state
        looked = np.tanh(states @ w["look"])
        weight = np.where(places.T > 0, np.exp(np.clip(looked @ w["attend"], -30, 30)), 1e-9)
        weight /= weight.sum(0)
        pooled = np.einsum("tn,tnu->nu", weight, states)
        chance = sigmoid(pooled @ w["judge"] + w["bias"])
        return chance, {"steps": steps, "states": states, "looked": looked, "weight": weight, "pooled": pooled}

    def gradients(self, features, places: np.ndarray, labels: np.ndarray, importance: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weighted log loss, back through time and into the embeddings."""
        w = self.weights
        embedded = self.embed(features)
        chance, kept = self.read(self.enter(embedded), places, keep=True)
        states, looked, weight = kept["states"], kept["looked"], kept["weight"]
        wrong = ((chance - labels) * importance / importance.sum()).astype(np.float32)
        back = wrong[:, None] * w["judge"]
        use = np.einsum("tnu,nu->tn", states, back)
        attended = weight * (use - (weight * use).sum(0))
        to_look = attended[..., None] * w["attend"] * (1 - looked**2)
        to_states = weight[..., None] * back + to_look @ w["look"].T
        flat = lambda x: x.reshape(-1, x.shape[-1])
        out = {
            "judge": kept["pooled"].T @ wrong, "bias": wrong.sum(keepdims=True),
            "attend": np.einsum("tn,tnu->u", attended, looked), "look": flat(states).T @ flat(to_look),
            "recur": np.zeros_like(w["recur"]),
        }
        to_inputs = np.zeros((len(embedded) + 1, 2, 3 * UNITS), np.float32)
        carried = np.zeros((2, len(places), UNITS), np.float32)
        for t in range(WINDOW - 1, -1, -1):
            state, own, renew, recall, fresh = kept["steps"][t]
            carried = carried + np.stack([to_states[t, :, :UNITS], to_states[-1 - t, :, UNITS:]])
            to_fresh = carried * renew * (1 - fresh**2)
            to_renew = carried * (fresh - state) * renew * (1 - renew)
            to_recall = to_fresh * own[..., 2 * UNITS :] * recall * (1 - recall)
            to_own = np.concatenate([to_renew, to_recall, to_fresh * recall], -1)
            to_given = np.concatenate([to_renew, to_recall, to_fresh], -1)
            np.add.at(to_inputs[:, 0], places[:, t], to_given[0])
            np.add.at(to_inputs[:, 1], places[:, -1 - t], to_given[1])
            out["recur"] += state.transpose(0, 2, 1) @ to_own
            carried = carried * (1 - renew) + to_own @ w["recur"].transpose(0, 2, 1)
        entered = to_inputs[1:].reshape(-1, 6 * UNITS)
        out |= {"enter": embedded.T @ entered, "shift": entered.sum(0)}
        to_embedded = entered @ w["enter"].T
        word, grams, begins = features
        counts = np.diff(begins, append=len(grams))
        each = np.repeat(to_embedded[:, :CHARACTER_SIZE] / counts[:, None], counts, axis=0)
        out["characters"], out["words"] = np.zeros_like(w["characters"]), np.zeros_like(w["words"])
        np.add.at(out["characters"], grams, each.astype(np.float32))
        np.add.at(out["words"], word, to_embedded[:, CHARACTER_SIZE:])
        return out

    def look_up(self, words: list[list[str]]) -> np.ndarray:
        """Rows of `inputs` for the words of all texts, in order."""
        if len(self.rows) > REMEMBERED:
            self.rows, self.inputs = {}, self.inputs[:1]
        new = [*({w for ws in words for w in ws} - self.rows.keys())]
        parts = [self.inputs]
        for i in range(0, len(new), TOGETHER):
            parts.append(self.enter(self.embed(word_features(new[i : i + TOGETHER])))[1:])
        self.rows.update(zip(new, range(len(self.rows) + 1, len(self.rows) + 1 + len(new))))
        self.inputs = np.concatenate(parts)
        return np.array([self.rows[w] for ws in words for w in ws], np.int64)

    def score(self, texts: list[str]) -> np.ndarray:
        """The highest chance of any window of each text; 0 for a text without words."""
        words = [WORD.findall(t.lower()) for t in texts]
        rows, counts = self.look_up(words), np.array([*map(len, words)], np.int64)
        begins, text = windows(counts)
        best = np.zeros(len(texts))
        for i in range(0, len(begins), TOGETHER):
            some = slice(i, i + TOGETHER)
            chance, _ = self.read(self.inputs, places_of(rows, counts, begins[some], text[some]))
            np.maximum.at(best, text[some], chance)
        return np.where(counts > 0, best, 0.0)


def places_of(rows: np.ndarray, counts: np.ndarray, begins: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The rows of each window's words; 0 where a short text has no more words."""
    at = begins[:, None] + np.arange(WINDOW)
    inside = at < np.cumsum(counts)[text][:, None]
    return np.where(inside, np.append(rows, 0)[np.where(inside, at, -1)], 0)


def fit(sample: list[tuple[str, int]], rounds: int = 8, steps: int = 20, batch: int = 384, seed: int = 5) -> RecurrentModel:
    """Train on the highest scoring windows of each document, chosen anew each round."""
    rng, model = np.random.default_rng(seed), RecurrentModel.new()
    words = [WORD.findall(t.lower()) for t, _ in sample]
    distinct = sorted({w for ws in words for w in ws})
    row = {w: i + 1 for i, w in enumerate(distinct)}
    features = word_features(distinct)
    bounds = np.append(features[2], len(features[1]))
    rows, counts = np.array([row[w] for ws in words for w in ws], np.int64), np.array([*map(len, words)], np.int64)
    begins, text = windows(counts)
    places, labels = places_of(rows, counts, begins, text), np.array([label for _, label in sample])
    share = labels.mean()
    adam = Adam(model.weights, 0.02, decay=1e-4)
    for turn in range(rounds):
        if turn:
            inputs = model.enter(model.embed(features))
            chance = np.concatenate([model.read(inputs, places[i : i + TOGETHER])[0] for i in range(0, len(places), TOGETHER)])
        else:
            chance = rng.random(len(places))
        order = np.lexsort((-chance, text))
        rank = np.arange(len(order)) - np.searchsorted(text, text[order])
        toxic_windows, clean_windows = TAUGHT[min(turn, len(TAUGHT) - 1)]
        pool = order[rank < np.where(labels[text[order]] == 1, toxic_windows, clean_windows)]
        for _ in range(steps):
            toxic, clean = pool[labels[text[pool]] == 1], pool[labels[text[pool]] == 0]
            chosen = np.concatenate([rng.choice(toxic, batch // 3), rng.choice(clean, batch - batch // 3)])
            used, local = np.unique(places[chosen], return_inverse=True)
            if used[0] > 0:
                used, local = np.append(0, used), local + 1
            own = used[1:] - 1
            sizes = bounds[own + 1] - bounds[own]
            first = np.cumsum(sizes) - sizes
            grams = features[1][np.arange(sizes.sum()) + np.repeat(bounds[own] - first, sizes)]
            target = labels[text[chosen]]
            importance = np.where(target == 1, max(share, 0.2) * 3, 1.0)
            adam.step(model.gradients((features[0][own], grams, first), local.reshape(-1, WINDOW), target, importance))
    return model


def score_toxicity(
    docs: DataFrame, labels: DataFrame, per_label: int = 800, id_column: str = "doc_id", text_column: str = "text",
    longest: int = LONGEST_TEXT,
) -> DataFrame:
    """The toxicity of every whole text, learned from labelled documents.

    `labels` holds ids and `label`, 1 for toxic and 0 for clean; at most `per_label`
    texts of each, of up to `longest` characters, are used.  Returns the id, `score` from 0 to 1 and `predicted`, 1
    from a score of 0.5 on.  A text that is null or without words scores 0, as does
    every text if the labels hold only one kind.
    """
    sample = [(t, int(label)) for t, label in labelled_texts(docs, labels, per_label, id_column, text_column, longest) if label in (0, 1)]
    sample = [(t, label) for t, label in sample if WORD.search(t)]
    model = fit(sample) if len({label for _, label in sample}) == 2 else None
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(texts: list[str | None]) -> dict:
        score = shared.value.score([t or "" for t in texts]) if shared.value else np.zeros(len(texts))
        return {"score": score, "predicted": (score >= 0.5).astype(np.int32)}

    return map_texts(docs, id_column, text_column, work, "score double, predicted int")
