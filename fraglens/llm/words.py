"""Vectorised word tables: where the words of Arrow text batches lie, and their hashes.

A word is a maximal run of bytes other than space and the control characters
tab to carriage return.  Texts are handled in slices that fit a core's cache, so
memory follows the longest single text and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 9, 10, 11, 12, 13]] = True
_AS_IS = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER = _AS_IS.copy()
_LOWER[65:91] += np.uint64(32)
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly: a bijection whose output bits all depend on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_TABLES = {base: _powers(base, SLICE_BYTES + 1) for base in (_BASE, _BASE_INVERSE)}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2 ** 64 for i below ``n``; lengths within a slice come from a table."""
    return _TABLES[base][:n] if n <= SLICE_BYTES + 1 else _powers(base, n)


@dataclass
class WordTable:
    """The words of consecutive texts: ``first_text`` is the batch index of text 0.

    Word w spans bytes ``begin[w]:end[w]`` of ``data``; text t owns the words
    ``offsets[t]:offsets[t + 1]`` and the bytes ``bounds[t]:bounds[t + 1]``.
    """

    first_text: int
    data: np.ndarray
    bounds: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and each text's byte offsets; null texts are empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data, offsets


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of whole texts of at most ``limit`` bytes, or of one longer text."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def word_tables(texts: pa.Array, lower: bool = False) -> Iterator[WordTable]:
    """The words of a text column, slice by slice; ``lower`` hashes A-Z as a-z."""
    data, offsets = text_bytes(texts)
    values = _LOWER if lower else _AS_IS
    for first, last in slices(offsets):
        part, bounds = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        inside = ~_SPACE[part]
        starts, ends = inside.copy(), np.empty_like(inside)
        starts[1:] &= ~inside[:-1]
        ends[:-1] = inside[:-1] & ~inside[1:]
        ends[-1:] = inside[-1:]
        edges = bounds[(bounds > 0) & (bounds < len(part))]  # a text's end also ends its last word
        starts[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        begin, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(values[part] * powers(_BASE, len(part)), out=sums[1:])
        hashes = mix((sums[end] - sums[begin]) * powers(_BASE_INVERSE, len(part) + 1)[begin])
        yield WordTable(first, part, bounds, begin, end, hashes, np.searchsorted(begin, bounds))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive words, by the run's first word."""
    n = max(len(words) - size + 1, 0)
    out = np.zeros(n, np.uint64)
    if not n:
        return out
    if size <= 8:
        for i in range(size):
            out = out * np.uint64(_BASE) + words[i:i + n]
        return mix(out)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers(_BASE, len(words)), out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * powers(_BASE_INVERSE, n))
