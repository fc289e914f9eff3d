"""Words, lines and hashes of whole text columns, read straight from Arrow buffers with numpy.

A text column arrives as one run of UTF-8 bytes plus row offsets.  Everything
here works on such runs, a few megabytes at a time, so no Python object is
made per word.  Hashes are 64 bits wide and do not depend on how rows are
grouped into runs.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 1 << 20  # a run holds whole rows, so one longer text makes a longer run

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def runs(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of consecutive runs of whole texts; NULL is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z lower-cased and nothing else changed."""
    return _LOWER[data]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any bits of the result can be used on their own."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Spans:
    """Hashes of any byte spans of one run, from one prefix sum."""

    def __init__(self, data: np.ndarray):
        power = np.full(len(data) + 1, _BASE, np.uint64)
        power[0] = 1
        np.cumprod(power, out=power)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * power[:-1], out=self.sums[1:])
        self.back = np.full(len(data) + 1, _INVERSE, np.uint64)
        self.back[0] = 1
        np.cumprod(self.back, out=self.back)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts] + (ends - starts).astype(np.uint64))


def word_mask(data: np.ndarray) -> np.ndarray:
    """True for each byte that belongs to a word (anything but ASCII white space)."""
    return ~_SPACE[data]


def word_spans(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each row (plus one) the index of its first word."""
    before = np.zeros(len(mask), bool)
    before[1:] = mask[:-1]
    after = np.zeros(len(mask), bool)
    after[:-1] = mask[1:]
    filled = offsets[:-1] < offsets[1:]
    before[offsets[:-1][filled]] = False
    after[offsets[1:][filled] - 1] = False
    starts = np.flatnonzero(mask & ~before)
    return starts, np.flatnonzero(mask & ~after) + 1, np.searchsorted(starts, offsets)


def windows(hashes: np.ndarray, firsts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``length`` words inside a row, and the index of each run's first word."""
    total = len(hashes) - length + 1
    if total <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    row = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    at = np.flatnonzero(row[:total] == row[length - 1 :])
    combined = np.zeros(total, np.uint64)
    for k in range(length):
        combined = combined * np.uint64(_BASE) + hashes[k : k + total]
    return mix(combined[at]), at


def per_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each row's span."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]
