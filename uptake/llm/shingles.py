"""Word shingles of whole texts as sets of 64-bit fingerprints, vectorised over an Arrow batch.

Words are runs of characters other than blank, tab, line feed, vertical tab, form feed and carriage return, after
lower-casing A-Z. Everything works on UTF-8 bytes, where those characters are single bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64)[_FOLD] * np.uint64(2) + np.uint64(1)

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_SLICE = 1 << 19  # bytes hashed at once, unless one word is longer


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, _SLICE), _powers(_INVERSE, _SLICE)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one-to-one)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and each text's bounds in them (NULL: empty)."""
    texts = texts.fill_null("").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def word_counts(texts: pa.Array) -> np.ndarray:
    """The number of words of every text."""
    data, bounds = text_bytes(texts)
    starts = ~_IS_SPACE[data]
    firsts = bounds[:-1][np.diff(bounds) > 0]
    at_first = starts[firsts]
    starts[1:] &= _IS_SPACE[data[:-1]]
    starts[firsts] = at_first
    return np.diff(np.searchsorted(np.flatnonzero(starts), bounds))


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word in text order, and each text's bounds in that list."""
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    space = _IS_SPACE[data]
    before = np.empty(n, dtype=bool)  # a word can start here: behind a space or at the start of a text
    before[0], before[1:] = True, space[:-1]
    before[bounds[:-1][bounds[:-1] < n]] = True
    starts = np.flatnonzero(before & ~space)
    after = np.empty(n, dtype=bool)
    after[-1], after[:-1] = True, space[1:]
    after[bounds[1:][bounds[1:] > 0] - 1] = True
    ends = np.flatnonzero(after & ~space) + 1
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        first = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, first + _SLICE, side="right")))
        size = int(ends[j - 1] - first)
        up, down = (_UP, _DOWN) if size <= _SLICE else (_powers(_BASE, size), _powers(_INVERSE, size))
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data[first:first + size]] * up[:size], out=sums[1:])
        at = starts[i:j] - first
        out[i:j] = (sums[ends[i:j] - first] - sums[at]) * down[at]
        i = j
    return mix(out), np.searchsorted(starts, bounds)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle fingerprints of every text end to end, and each text's bounds in them.

    A text with fewer than ``size`` words has its whole word sequence as its only shingle; one without words has none.
    """
    words, bounds = word_hashes(*text_bytes(texts))
    counts = np.diff(bounds)
    step = np.uint64(0xD6E8FEB86659FD93)
    rows = np.maximum(counts - size + 1, (counts > 0).astype(np.int64))
    out_bounds = np.concatenate([[0], np.cumsum(rows)])
    if not len(words):
        return np.zeros(0, np.uint64), out_bounds
    rolled = words.copy()
    for k in range(1, size):
        rolled = rolled[:-1] * step + words[k:] if len(rolled) > 1 else np.zeros(0, np.uint64)
    out = np.empty(out_bounds[-1], dtype=np.uint64)
    long = counts >= size
    place = np.arange(out_bounds[-1]) - np.repeat(out_bounds[:-1] - bounds[:-1], rows)
    whole = np.repeat(long, rows)
    out[whole] = rolled[place[whole]]
    for length in range(1, size):
        short = np.flatnonzero(counts == length)
        h = words[bounds[short]]
        for k in range(1, length):
            h = h * step + words[bounds[short] + k]
        out[out_bounds[short]] = h ^ np.uint64(length)
    out = mix(out)
    for a, b in zip(out_bounds[:-1], out_bounds[1:]):
        out[a:b].sort()
    fresh = np.ones(len(out), dtype=bool)
    fresh[1:] = out[1:] != out[:-1]
    fresh[out_bounds[:-1][rows > 0]] = True
    kept = np.concatenate([[0], np.cumsum(fresh)])
    return out[fresh], kept[out_bounds]
