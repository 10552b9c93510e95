"""Words of whole texts, hashed with numpy, and the column expressions that agree with them.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  Only A-Z are lower-cased, so that Python and
Spark see the same words in every locale.
"""

from __future__ import annotations

from functools import cache

import numpy as np
from pyspark.sql import Column, functions as F

SPACES = r"[\x20\x09-\x0D]+"

_CHUNK = 1 << 22
_BASE = 0x9E3779B97F4A7C15 | 1
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@cache
def _tables(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse for data of less than ``2**bits`` bytes."""
    return _powers(_BASE, 1 << bits), _powers(pow(_BASE, -1, 1 << 64), 1 << bits)


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of every word in an array of UTF-8 bytes."""
    edge = np.empty(len(data) + 2, bool)
    edge[0] = edge[-1] = True
    edge[1:-1] = _IS_SPACE[data]
    turn = np.flatnonzero(edge[1:] != edge[:-1])
    return turn[::2], turn[1::2]


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; equal bytes hash alike wherever they stand.

    The hash is a polynomial over the bytes, taken as a difference of running
    sums, so the cost does not depend on the number or length of the spans.
    Spans longer than the chunk size are hashed chunk by chunk.
    """
    if len(data) < _CHUNK:
        power, inverse = _tables(len(data).bit_length())
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODE[data] * power[: len(data)], out=total[1:])
        return mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))
    out = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        stop = max(at + 1, int(np.searchsorted(end, start[at] + _CHUNK - 1, "right")))
        first, last = int(start[at]), int(end[stop - 1])
        if last - first < _CHUNK:
            out[at:stop] = hash_spans(data[first:last], start[at:stop] - first, end[at:stop] - first)
        else:
            parts = np.arange(first, last, _CHUNK - 1)
            pieces = [hash_spans(data[a:b], np.array([0]), np.array([b - a]))[0]
                      for a, b in zip(parts, [*parts[1:], last])]
            out[at] = mix(np.bitwise_xor.accumulate(np.asarray(pieces) + np.arange(len(pieces), dtype=np.uint64))[-1:])[0]
        at = stop
    return out


def gram_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` bytes in a row, the same as ``hash_spans`` gives; for less than 4 MB of data."""
    power, inverse = _tables(len(data).bit_length())
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[data] * power[: len(data)], out=total[1:])
    return mix((total[width:] - total[: -width]) * inverse[: len(data) - width + 1] + np.uint64(width))


def lower_bytes(text: str | None) -> np.ndarray:
    """The UTF-8 bytes of a text with A-Z in lower case (null counts as empty)."""
    return _LOWER[np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)]


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per lower-cased word of the text, in order."""
    data = lower_bytes(text)
    return hash_spans(data, *word_bounds(data))


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``width`` words.

    A text with fewer words is one shingle as a whole; no words give none.
    """
    if not len(words):
        return np.empty(0, np.uint64)
    span = min(width, len(words))
    last = len(words) - span + 1
    total = words[:last].copy()
    for k in range(1, span):
        total *= np.uint64(_BASE)
        total += words[k : k + last]
    return np.unique(mix(total))


def words_of(text: Column, separators: str = SPACES) -> Column:
    """The words of a text as an array column; null and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def lower_ascii(text: Column) -> Column:
    """The text with A-Z, and nothing else, in lower case."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
