"""Vectorised text helpers for Arrow batches of documents.

The functions work on the UTF-8 bytes of many documents at once.  A batch is
cut into slices of about half a megabyte of text (a longer document is a slice
of its own), so working memory stays bounded however large the Arrow batch is.
Hashes are polynomial in 64-bit arithmetic, which gives the hash of any byte
range from one running sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20_011).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class TextSlice(NamedTuple):
    """Consecutive documents of a batch: rows ``first`` to ``last`` (exclusive).

    ``data`` holds their bytes end to end; document i lies between
    ``bounds[i]`` and ``bounds[i + 1]``.
    """

    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray


def text_slices(column: pa.Array) -> Iterator[TextSlice]:
    """Cut a string column into slices; a null text counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield TextSlice(first, last, raw[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        first = last


def _power(kind: str, base: int, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a 64-bit hash so that every bit depends on all of them."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def running_hash(data: np.ndarray) -> np.ndarray:
    """Running sum from which ``range_hash`` reads the hash of any byte range."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power("up", _BASE, len(data)), out=total[1:])
    return total


def range_hash(total: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start to each end, equal for equal bytes."""
    return mix((total[ends] - total[starts]) * _power("down", _INVERSE, len(total))[starts])


def window_hash(total: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` bytes that start at each position (unmixed, for comparing and ordering)."""
    n = len(total) - width
    if n <= 0:
        return np.zeros(0, np.uint64)
    return (total[width:] - total[:n]) * _power("down", _INVERSE, n)


def word_spans(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words (runs without ASCII white space): starts, ends, and each document's first word number.

    The last array has one more entry than there are documents.
    """
    solid = ~IS_SPACE[part.data]
    begins, stops = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    stops[:-1] &= ~solid[1:]
    full = part.bounds[1:] > part.bounds[:-1]
    heads, tails = part.bounds[:-1][full], part.bounds[1:][full] - 1
    begins[heads] = solid[heads]
    stops[tails] = solid[tails]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return starts, ends, np.searchsorted(starts, part.bounds)


def word_windows(words: np.ndarray, firsts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` consecutive words of one document, and the window's first word."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    h = words[:n].copy()
    for k in range(1, width):
        h *= np.uint64(_BASE)
        h += words[k:k + n]
    keep = np.ones(len(words), bool)
    for k in range(1, width):  # windows that would run into the next document
        at = firsts[1:] - k
        keep[at[(at >= 0) & (at < len(words)) & (at >= firsts[:-1])]] = False
    at = np.flatnonzero(keep[:n])
    return mix(h[at]), at
