"""Hashes of the words of many texts at once, on Arrow columns.

Texts are handled as one array of UTF-8 bytes.  A word's hash is a polynomial in its
bytes, taken from running sums, so the cost per byte is a few vector operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
#: ASCII white space; the rest of a text is words.
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Everything but ASCII letters and digits and the bytes of other characters.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


def column(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    """One string array without NULLs (they become empty texts)."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
        if isinstance(values, pa.ChunkedArray):
            values = pa.concat_arrays(values.chunks) if values.num_chunks else pa.array([], pa.string())
    return pc.fill_null(values.cast(pa.large_string()), "")


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and the n + 1 offsets that part them."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    own = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data else np.empty(0, np.uint8)
    return own, at - at[0]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Runs of whole texts of about ``size`` bytes, with the number of the first text; a longer text is one run."""
    _, at = utf8(texts)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(at, at[start] + size, "right")) - 1)
        yield start, texts.slice(start, end - start)
        start = end


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(BASE, -1, 1 << 64)
    up, down = np.full(n, BASE, np.uint64), np.full(n, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a 64-bit hash over all its bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order; by sorting, which is faster here than ``np.unique``."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The value of each run of equal neighbours, and where the run starts."""
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.empty(0, np.int64)
    return values[first], first


def word_spans(data: np.ndarray, at: np.ndarray, breaks: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of each word; words are parted by the bytes in ``breaks`` and the texts' offsets ``at``."""
    gap = np.empty(len(data) + 1, bool)
    gap[0], gap[1:] = True, breaks[data]
    before = gap[:-1].copy()
    before[at[:-1][at[:-1] < len(data)]] = True
    first = np.flatnonzero(before & ~gap[1:])
    after = np.append(before[1:], True)
    return first, np.flatnonzero((after | np.append(gap[2:], True)) & ~gap[1:]) + 1


def word_hashes(data: np.ndarray, at: np.ndarray, breaks: np.ndarray = SPACE,
                heads: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    """Hash of each word, the n + 1 word offsets of the texts, and with ``heads`` the hash of each word's first bytes.

    Words are lower-cased in A-Z and parted by the bytes in ``breaks``.
    """
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(at), np.int64), np.empty(0, np.uint64) if heads else None
    up, down = _powers(1 << max(21, int(len(data)).bit_length()))
    first, last = word_spans(data, at, breaks)
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum((LOWER[data].astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    hashed = mix((sums[last] - sums[first]) * down[first])
    head = mix((sums[np.minimum(last, first + heads)] - sums[first]) * down[first] + np.uint64(1)) if heads else None
    return hashed, np.searchsorted(first, at), head


def shingle_hashes(words: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``size`` words inside a text, and the n + 1 offsets of the texts.

    A text with fewer words has its whole sequence as one shingle; a text without words has none.
    """
    counts = np.diff(at)
    out = np.cumsum(np.concatenate([[0], np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))]))
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    starts = np.repeat(at[:-1] - out[:-1], np.diff(out)) + np.arange(out[-1])
    ends = np.repeat(at[1:], np.diff(out))
    total = np.zeros(len(starts), np.uint64)
    for i in range(size):
        inside = starts + i < ends
        total = mix(total + np.where(inside, padded[np.minimum(starts + i, len(words))], np.uint64(i)))
    return total, out
