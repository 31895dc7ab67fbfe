"""Words of many texts at once, as 64-bit hashes computed over the raw UTF-8 bytes.

A word's hash is a polynomial in its bytes modulo 2**64, read off a running sum over many words at
once, so no string object is made per word.  Equal words have equal hashes everywhere; two
different words share one with a chance of about 2**-64.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLANKS = bytes([0x20, *range(0x09, 0x0E)])
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Lower-case A-Z; words are runs of anything but ASCII white space.
WHITE_SPACE = bytes(0x20 if b in BLANKS else _LOWER[b] for b in range(256))
#: Lower-case A-Z; words are runs of ASCII letters, digits and all non-ASCII characters.
ALPHANUMERIC = bytes(_LOWER[b] if b >= 128 or chr(b).isalnum() else 0x20 for b in range(256))

STRETCH = 1 << 17  # bytes of text hashed at once

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers = np.ones((2, 1), np.uint64)


def _powers_up_to(n: int) -> np.ndarray:
    """Powers of the base and of its inverse, kept between calls."""
    global _powers
    if _powers.shape[1] < n:
        steps = np.empty((2, n + n // 4), np.uint64)
        steps[0], steps[1] = _BASE, _BASE_INVERSE
        steps[:, 0] = 1
        _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers[:, :n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a one-to-one map)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    data: bytes  # the folded text of all rows
    hashes: np.ndarray  # one per word
    starts: np.ndarray  # byte positions in data
    ends: np.ndarray
    first: np.ndarray  # row i has the words first[i] to first[i + 1]

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i] : self.ends[i]]


def text_bytes(texts: pa.Array) -> tuple[memoryview, np.ndarray]:
    """The UTF-8 bytes of all texts (null: none), and where each begins in them, with the end of the last."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return memoryview(b""), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return memoryview(data or b"")[at[0] : at[-1]], at - at[0]


def split_words(texts: pa.Array, fold: bytes = WHITE_SPACE) -> Words:
    """The words of each text (null: none), after mapping its bytes through ``fold``."""
    raw, at = text_bytes(texts)
    data = bytes(raw).translate(fold)
    a = np.frombuffer(data, np.uint8)
    if not len(a):
        none = np.zeros(0, np.int64)
        return Words(data, none.astype(np.uint64), none, none, np.zeros(len(at), np.int64))
    inside = a != 0x20
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    heads, tails = at[:-1][at[:-1] < len(a)], at[1:][at[1:] > 0] - 1
    opens[heads], closes[tails] = inside[heads], inside[tails]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes, k = np.empty(len(starts), np.uint64), 0
    while k < len(starts):  # a stretch of words at a time, so that the 64-bit sums stay small
        some = slice(k, max(k + 1, int(np.searchsorted(ends, starts[k] + STRETCH, side="right"))))
        low, high = int(starts[k]), int(ends[some][-1])
        power, inverse = _powers_up_to(high - low)
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum((a[low:high].astype(np.uint64) + np.uint64(1)) * power, out=total[1:])
        first, last = starts[some] - low, ends[some] - low
        hashes[some] = mix((total[last] - total[first]) * inverse[first])
        k = some.stop
    return Words(data, hashes, starts, ends, np.searchsorted(starts, at))
