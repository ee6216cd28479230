"""Word hashes of whole Arrow text columns in numpy.

Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z. Hashes come from one running sum
over the bytes, so the cost per byte does not depend on the words, and texts
are read in slices of bounded size, however long one text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


class Words(NamedTuple):
    """Words of a slice, in text order. ``doc`` is the row in the batch;
    ``start`` and ``stop`` are byte positions in the batch's buffer."""

    hash: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    stop: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(kind: str, size: int) -> np.ndarray:
    if len(_powers[kind]) < size:
        factors = np.full(max(size, SLICE_BYTES * 2), _BASE if kind == "up" else _INVERSE, np.uint64)
        factors[0] = 1
        _powers[kind] = np.cumprod(factors, dtype=np.uint64)
    return _powers[kind][:size]


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the n + 1 bounds of its rows
    (a null row is empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8), bounds


def _slices(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Byte ranges that end between words or between rows."""
    start, end = int(bounds[0]), int(bounds[-1])
    while start < end:
        stop = min(start + SLICE_BYTES, end)
        row_end = int(bounds[np.searchsorted(bounds, stop)])
        while stop < row_end:
            space = np.flatnonzero(_SPACE[data[stop : min(stop + SLICE_BYTES, row_end)]])
            if len(space):
                stop += int(space[0])
                break
            stop = min(stop + SLICE_BYTES, row_end)
        yield start, stop
        start = stop


def words(data: np.ndarray, bounds: np.ndarray) -> Iterator[Words]:
    for low, high in _slices(data, bounds):
        piece = data[low:high]
        inside = ~_SPACE[piece]
        first, last = inside.copy(), inside.copy()
        cuts = bounds[np.searchsorted(bounds, low, "right") : np.searchsorted(bounds, high)] - low
        before, after = ~inside[:-1], ~inside[1:]
        before[cuts[cuts > 0] - 1] = True
        after[cuts[cuts > 0] - 1] = True
        first[1:] &= before
        last[:-1] &= after
        start, stop = np.flatnonzero(first), np.flatnonzero(last) + 1
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[piece] * _power_table("up", len(piece)), out=total[1:])
        value = (total[stop] - total[start]) * _power_table("down", len(piece) + 1)[start]
        start, stop = start + low, stop + low
        yield Words(mix(value), np.searchsorted(bounds, start, "right") - 1, start, stop)


def word_hash(word: str) -> int:
    """The hash that ``words`` gives this one word."""
    data, bounds = text_buffer(pa.array([word]))
    return int(next(words(data, bounds)).hash[0])


def all_words(column: pa.Array) -> Words:
    """Every word of a column at once."""
    data, bounds = text_buffer(column)
    parts = list(words(data, bounds))
    if not parts:
        return Words(np.empty(0, np.uint64), *(np.empty(0, np.int64) for _ in range(3)))
    return Words(*map(np.concatenate, zip(*parts, strict=True)))


def run_hashes(value: np.ndarray, size: int) -> np.ndarray:
    """A hash for every ``size`` neighbouring words, from the words' hashes."""
    total = np.zeros(len(value) + 1, np.uint64)
    np.cumsum(value * _power_table("up", len(value)), out=total[1:])
    return mix((total[size:] - total[:-size]) * _power_table("down", len(total))[: len(total) - size])


def row_groups(column: pa.Array, limit: int = 1 << 22) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``limit`` bytes of text each, at most
    65,536 rows; one longer text is a range of its own."""
    _, bounds = text_buffer(column)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1)
        stop = min(stop, len(column), row + (1 << 16))
        yield row, stop
        row = stop


def signed(x: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(x).view(np.int64)
