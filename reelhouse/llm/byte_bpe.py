"""Byte-level BPE: encoding, decoding and token counts from a tokenizer's JSON file.

A text is cut at special strings, then into pre-tokens (a word with its leading
blank, a number, a run of symbols, white space).  Each pre-token is merged alone.
A short one holds its parts and the ranks of adjacent pairs in two contiguous
rows: the lowest rank is searched for, the boundary there is deleted, and the two
neighbouring ranks are looked up again.  Many pre-tokens take these steps together,
as the rows of a matrix.  A long one, where repeated scans would cost the square of
its length, keeps its pairs in a heap; both give the same parts.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Iterable
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from reelhouse.llm.batches import map_texts

PRE_TOKEN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SHORT_BYTES = 128
# Pre-tokens merged at once.
TOGETHER = 20_000
NEVER = 1 << 60
# Ids and ranks are packed two to a number.
BITS = 24
LOW = (1 << BITS) - 1
# Pre-tokens beyond which a worker forgets what it has merged and starts afresh.
REMEMBERED = 300_000


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in the vocabulary's strings.

    Printable Latin-1 characters stand for themselves, the others, in order, for
    the code points from 256 on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in own)
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(others)}


class ByteBpe:
    """A vocabulary with its merges, small enough (a few MB) to send to every task."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            stored = json.load(f)
        self.vocabulary: dict[str, int] = stored["model"]["vocab"]
        self.merge_list = [m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in stored.get("added_tokens", [])}

    def __getstate__(self):
        return {k: self.__dict__[k] for k in ("vocabulary", "merge_list", "special")}

    @cached_property
    def pairs(self) -> dict[int, int]:
        """For each pair of ids that may be joined, its rank and the joined id.

        Both pairs are packed into one number, so that the lowest number is the
        lowest rank: left and right id in the key, rank and joined id in the value.
        """
        ids = self.vocabulary
        return {
            ids[a] << BITS | ids[b]: rank << BITS | ids[a + b] for rank, (a, b) in enumerate(self.merge_list)
        }

    @cached_property
    def byte_ids(self) -> list[int]:
        letters = byte_letters()
        return [self.vocabulary[letters[b]] for b in range(256)]

    @cached_property
    def token_bytes(self) -> dict[int, bytes]:
        of_letter = {letter: b for b, letter in byte_letters().items()}
        plain = {i: bytes(of_letter[c] for c in s) for s, i in self.vocabulary.items()}
        return plain | {i: s.encode() for s, i in self.special.items()}

    @cached_property
    def pre_token(self) -> regex.Pattern:
        return regex.compile(PRE_TOKEN)

    @cached_property
    def special_strings(self) -> regex.Pattern | None:
        longest_first = sorted(self.special, key=len, reverse=True)
        return regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if longest_first else None

    def pieces(self, text: str) -> Iterable[str]:
        """Pre-tokens and special strings of a text, in order."""
        if not self.special or not any(s in text for s in self.special):
            return self.pre_token.findall(text)
        parts = self.special_strings.split(text)
        return chain.from_iterable([p] if i % 2 else self.pre_token.findall(p) for i, p in enumerate(parts))

    def merge(self, pieces: list[str]) -> dict[str, list[int]]:
        """Token ids of each pre-token or special string."""
        merged, short = {}, {}
        for piece in pieces:
            raw = piece.encode("utf-8")
            if piece in self.special:
                merged[piece] = [self.special[piece]]
            elif len(raw) > SHORT_BYTES:
                merged[piece] = self._merge_long([self.byte_ids[b] for b in raw])
            else:
                short.setdefault(-(-len(raw) // 8) * 8, []).append((piece, raw))
        for width, group in short.items():
            for start in range(0, len(group), TOGETHER):
                some = group[start : start + TOGETHER]
                merged.update(zip((p for p, _ in some), self._merge_short([raw for _, raw in some], width)))
        return merged

    @cached_property
    def sorted_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        keys = np.fromiter(self.pairs.keys(), np.int64)
        order = np.argsort(keys)
        return keys[order], np.fromiter(self.pairs.values(), np.int64)[order]

    def _joins(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, found = self.sorted_pairs
        wanted = left << BITS | right
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, found[at], NEVER)

    def _merge_short(self, words: list[bytes], width: int) -> list[list[int]]:
        """Token ids of words of at most `width` bytes; a row of the matrices is a word."""
        sizes = np.fromiter(map(len, words), np.int64)
        raw = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width)
        parts = np.where(np.arange(width) < sizes[:, None], np.array(self.byte_ids)[raw], LOW)
        joins = self._joins(parts[:, :-1], parts[:, 1:])
        rows, done = np.arange(len(words)), [[]] * len(words)
        while len(rows):
            if not joins.shape[1]:
                ended = np.ones(len(rows), bool)
            else:
                at = joins.argmin(1)
                best = joins[np.arange(len(rows)), at]
                ended = best == NEVER
            for row, ids, n in zip(rows[ended].tolist(), parts[ended].tolist(), sizes[ended].tolist()):
                done[row] = ids[:n]
            if ended.all():
                break
            rows, parts, joins, sizes = rows[~ended], parts[~ended], joins[~ended], sizes[~ended] - 1
            at, joined, each = at[~ended], best[~ended] & LOW, np.arange(len(rows))
            parts = parts[np.arange(parts.shape[1]) != at[:, None] + 1].reshape(len(rows), -1)
            joins = joins[np.arange(joins.shape[1]) != at[:, None]].reshape(len(rows), -1)
            parts[each, at] = joined
            left, right = at > 0, at < joins.shape[1]
            joins[each[left], at[left] - 1] = self._joins(parts[each[left], at[left] - 1], joined[left])
            joins[each[right], at[right]] = self._joins(joined[right], parts[each[right], at[right] + 1])
        return done

    def _merge_long(self, parts: list[int]) -> list[int]:
        end, heap = len(parts), []
        before, after = [*range(-1, end - 1)], [*range(1, end + 1)]

        def offer(i: int) -> None:
            if i >= 0 and after[i] < end:
                pair = parts[i] << BITS | parts[after[i]]
                if pair in self.pairs:
                    # By rank, then place: the order in which a scan finds equal ranks.
                    heapq.heappush(heap, (self.pairs[pair], i, pair))

        for i in range(end - 1):
            offer(i)
        while heap:
            found, i, pair = heapq.heappop(heap)
            j = after[i]
            if j >= end or parts[i] << BITS | parts[j] != pair:
                continue
            parts[i], parts[j] = found & LOW, -1
            after[i] = after[j]
            if after[i] < end:
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [p for p in parts if p >= 0]

    @cached_property
    def remembered(self) -> dict[str, list[int]]:
        return {}

    def remember(self, pieces: Iterable[str]) -> dict[str, list[int]]:
        """Token ids by pre-token, at least of those given; the new ones are merged together."""
        known, wanted = self.remembered, {*pieces}
        if len(known) > REMEMBERED:
            known.clear()
        known.update(self.merge([*(wanted - known.keys())]))
        return known

    def encode(self, texts: list[str]) -> list[list[int]]:
        pieces = [[*self.pieces(t)] for t in texts]
        ids_of = self.remember(chain.from_iterable(pieces)).__getitem__
        return [[*chain.from_iterable(map(ids_of, p))] for p in pieces]

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")

    def whole_tokens(self) -> frozenset[str]:
        """Strings proven to encode alone as one token, by merging each of them."""
        strings = (b.decode("utf-8", "ignore") for b in self.token_bytes.values())
        return frozenset(s for s, ids in self.merge([*{*strings} - {""}]).items() if len(ids) == 1)


def encode_texts(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every text, and the text that they decode to.

    Returns the id, `ids` (array<int>) and `decoded`.  A null or empty text has no
    ids and decodes to ''.  Repeated rows are kept; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ByteBpe(tokenizer))

    def work(texts: list[str | None]) -> dict:
        bpe = shared.value
        ids = bpe.encode([t or "" for t in texts])
        return {"ids": pa.array(ids, pa.list_(pa.int32())), "decoded": [bpe.decode(i) for i in ids]}

    return map_texts(docs, id_column, text_column, work, "ids array<int>, decoded string")


def encoding_digests(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode and decode every text and return fingerprints instead of the contents.

    Returns the id, `n_tokens`, `ids_sha256` (of the decimal ids joined by commas)
    and `decoded_sha256` (of the decoded text in UTF-8), both in lower-case hex.
    A null text counts as an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ByteBpe(tokenizer))

    def work(texts: list[str | None]) -> dict:
        bpe, n, of_ids, of_text = shared.value, [], [], []
        for ids in bpe.encode([t or "" for t in texts]):
            n.append(len(ids))
            of_ids.append(hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
            of_text.append(hashlib.sha256(bpe.decode(ids).encode()).hexdigest())
        return {"n_tokens": n, "ids_sha256": of_ids, "decoded_sha256": of_text}

    return map_texts(docs, id_column, text_column, work, "n_tokens long, ids_sha256 string, decoded_sha256 string")

