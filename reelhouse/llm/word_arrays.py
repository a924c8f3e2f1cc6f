"""Words of many texts as numpy arrays, for work on whole batches at once."""

from __future__ import annotations

import re
import unicodedata

import numpy as np

# Bytes that belong to words: ASCII letters and digits, and all of non-ASCII characters.
IN_WORD = np.zeros(256, bool)
IN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
# Scripts that put no blanks between words: Thai, Lao, Myanmar, Khmer, Tai, Balinese,
# Javanese, Japanese, Chinese and Yi.
UNSPACED = re.compile(
    "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u1950-\u19df\u1a20-\u1aaf\u1b00-\u1b7f\u3005-\u3007\u3040-\u31ff"
    "\u3400-\u4dbf\u4e00-\ua4cf\ua980-\ua9ff\uaa60-\uaa7f\uf900-\ufaff\uff66-\uff9f\U0001b000-\U0001b16f\U00020000-\U0003ffff]"
)
MULTIPLIER = 0x9E3779B97F4A7C15
_POWERS = np.full(1 << 16, MULTIPLIER, np.uint64)
_POWERS[0] = 1
_POWERS = np.multiply.accumulate(_POWERS)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that similar ones differ in all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def as_bytes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, each followed by a line break, and where each begins.

    The second array has one more entry, the end of the last text.
    """
    raw = [t.encode("utf-8", "replace") + b"\n" for t in texts]
    return np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)])


def spans(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words, which are runs of letters and digits."""
    inside = np.concatenate([[False], IN_WORD[raw], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word; equal words have equal hashes wherever they stand."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sizes = ends - starts
    letters = raw[IN_WORD[raw]].astype(np.uint64) + np.uint64(1)
    first = np.cumsum(sizes) - sizes
    place = np.arange(len(letters)) - np.repeat(first, sizes)
    return mix(np.add.reduceat(letters * _POWERS[place & 0xFFFF], first))


def separate(texts: list[str]) -> list[str]:
    """The texts with blanks wherever a word ends beyond ASCII.

    Non-ASCII characters other than letters, marks and numerals become blanks.  In
    scripts without blanks between words each character is a word.
    """

    def written(c: str) -> str:
        if c.isascii():
            return c
        if unicodedata.category(c)[0] not in "LMN":
            return " "
        return f" {c} " if UNSPACED.match(c) else c

    table = {ord(c): written(c) for c in set().union(*texts)}
    if all(chr(c) == w for c, w in table.items()):
        return texts
    return [t if t.isascii() else t.translate(table) for t in texts]


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all texts, and where each text's words begin."""
    raw, begins = as_bytes(separate([t.lower() for t in texts]))
    starts, ends = spans(raw)
    return hashes(raw, starts, ends), np.searchsorted(starts, begins)
