"""Language identification by unigram piece models that sum over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary.  A
word's probability is the sum over all ways to cut it into pieces, found by the
forward algorithm; the models are fitted by expectation maximisation, which weighs
each way by its probability.  A document is scored over all of its words.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.batches import map_texts
from reelhouse.llm.samples import LONGEST_TEXT, labelled_texts

WORD = regex.compile(r"\p{L}+")
WORD_START = "▁"
# Letters of the words whose scores a task keeps.
REMEMBERED = 4_000_000
SMOOTHING = 0.05
UNDETERMINED = "und"


class LanguageModels:
    """Piece probabilities per language, with the words scored so far."""

    def __init__(self, pieces: dict[str, int], languages: list[str], chances: np.ndarray):
        self.pieces, self.languages, self.chances = pieces, languages, chances
        self.rows: dict[str, int] = {}
        self.letters = 0
        self.scores = np.zeros((0, len(languages)), np.float32)

    def __getstate__(self):
        return {"pieces": self.pieces, "languages": self.languages, "chances": self.chances}

    def __setstate__(self, state):
        self.__init__(**state)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language."""
        made = np.zeros((len(words), len(self.languages)), np.float32)
        for places, ids in lattices(self.pieces, words):
            made[places] = forward(self.chances, ids)[-1]
        return made

    def score(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Log probabilities and number of words of each text."""
        words = [WORD.findall(t.lower()) for t in texts]
        if self.letters > REMEMBERED:
            self.rows, self.scores, self.letters = {}, self.scores[:0], 0
        new = [*({w for ws in words for w in ws} - self.rows.keys())]
        self.scores = np.concatenate([self.scores, self.word_scores(new)])
        self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
        self.letters += sum(map(len, new))
        sums = [self.scores[[*map(self.rows.__getitem__, ws)]].sum(0, dtype=float) for ws in words if ws]
        counts = np.array([len(ws) for ws in words])
        totals = np.zeros((len(texts), len(self.languages)))
        totals[counts > 0] = np.array(sums).reshape(-1, len(self.languages))
        return totals, counts


def lattices(pieces: dict[str, int], words: list[str]):
    """Words by length, each with the id of every piece it may be cut into.

    Yields the words' places and an array of (word, end, piece length) of ids; the last
    id stands for text that is no piece.  A single unknown letter counts as the last
    but one, so that every word has a segmentation.
    """
    by_length: dict[int, list[int]] = {}
    for i, w in enumerate(words):
        by_length.setdefault(len(w) + 1, []).append(i)
    unknown, none, longest = len(pieces), len(pieces) + 1, max(map(len, pieces))
    for size, places in by_length.items():
        ids = np.full((len(places), size + 1, longest + 1), none, np.int32)
        marked = [WORD_START + words[i] for i in places]
        for end in range(1, size + 1):
            for length in range(1, min(end, longest) + 1):
                other = unknown if length == 1 else none
                ids[:, end, length] = [pieces.get(w[end - length : end], other) for w in marked]
        yield places, ids


def forward(chances: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Log of the summed probability of all segmentations up to each place: (place, word, language).

    Each place is computed relative to the one before it, so that no word is too long.
    """
    _, places, lengths = ids.shape
    reached = np.zeros((places, ids.shape[0], chances.shape[1]))
    # The places before this one, the nearest first, as multiples of the nearest.
    recent = [np.ones_like(reached[0])]
    for end in range(1, places):
        step = sum(before * chances[ids[:, end, length]] for length, before in enumerate(recent, 1))
        reached[end] = reached[end - 1] + np.log(step)
        recent = [recent[0], *(before / step for before in recent[: lengths - 2])]
    return reached


def fit(pieces: dict[str, int], sample: list[tuple[str, str]], rounds: int = 3) -> LanguageModels:
    """Piece probabilities from labelled texts, by expectation maximisation."""
    languages = sorted({language for _, language in sample})
    counts = {language: Counter() for language in languages}
    for text, language in sample:
        counts[language].update(WORD.findall(text.lower()))
    words = sorted(set().union(*counts.values()))
    weights = np.array([[counts[g][w] for g in languages] for w in words], float).reshape(-1, len(languages))
    size = len(pieces) + 2
    chances = np.full((size, len(languages)), 1.0 / size)
    chances[-1] = 0
    held = [*lattices(pieces, words)]
    for _ in range(rounds):
        expected = np.zeros_like(chances)
        for places, ids in held:
            ahead = forward(chances, ids)
            last = ids.shape[1] - 1
            # How often a piece is expected to end at each place.
            ends = np.zeros_like(ahead)
            ends[last] = weights[places]
            for end in range(last, 0, -1):
                for length in range(1, min(end, ids.shape[2] - 1) + 1):
                    share = np.exp(ahead[end - length] - ahead[end]) * chances[ids[:, end, length]]
                    np.add.at(expected, ids[:, end, length], ends[end] * share)
                    ends[end - length] += ends[end] * share
        expected[:-1] += SMOOTHING
        expected[-1] = 0
        chances = expected / expected.sum(0)
    return LanguageModels(pieces, languages, chances)


def read_pieces(path: str) -> dict[str, int]:
    """The lower-case letter pieces of a SentencePiece model, numbered."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    fit_for = (p for p in texts if p.lower() == p and p.removeprefix(WORD_START).isalpha())
    return {p: i for i, p in enumerate(dict.fromkeys([*fit_for, WORD_START]))}


def identify_languages(
    docs: DataFrame,
    labels: DataFrame,
    vocabulary: str,
    per_language: int = 400,
    id_column: str = "doc_id",
    text_column: str = "text",
    longest: int = LONGEST_TEXT,
) -> DataFrame:
    """The likeliest language of every whole text, with its probability.

    `labels` holds ids and `label`, the known languages to learn from; at most
    `per_language` texts of each, of up to `longest` characters, are used.  Returns the id, `lang_pred` and `score`.
    Of languages that are equally likely, the first by name counts.
    A text that is null or has no letter gets 'und' with score 0, and so does every
    text if nothing is labelled.
    """
    sample = labelled_texts(docs, labels, per_language, id_column, text_column, longest)
    if not sample:
        undetermined = F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        return docs.select(F.col(id_column), *undetermined)
    shared = docs.sparkSession.sparkContext.broadcast(fit(read_pieces(vocabulary), sample))

    def work(texts: list[str | None]) -> dict:
        models = shared.value
        totals, counts = models.score([t or "" for t in texts])
        chances = np.exp(totals - totals.max(1, keepdims=True))
        score = 1 / chances.sum(1)
        names = [models.languages[i] if n else UNDETERMINED for i, n in zip(totals.argmax(1), counts)]
        return {"lang_pred": names, "score": np.where(counts > 0, score, 0.0)}

    return map_texts(docs, id_column, text_column, work, "lang_pred string, score double")
