"""Texts of an Arrow column as flat arrays: bytes, words and word hashes, without per-word Python."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in runs of about this many bytes; a longer text makes a run of its own.
RUN_BYTES = 1 << 19
#: Rows of a run at most, so that tables with a line for each row stay small when texts are short.
RUN_ROWS = 256

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


@dataclass
class Run:
    """Rows ``first`` to ``first + rows - 1`` of a column: their bytes, and where each row begins in them."""

    first: int
    rows: int
    data: np.ndarray
    starts: np.ndarray  # rows + 1 entries


@dataclass
class Words:
    """Words of a run: byte ranges, 64-bit hashes, and the first word of each row (rows + 1 entries)."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    rows: np.ndarray


def runs(column: pa.Array, limit: int = RUN_BYTES, rows: int = RUN_ROWS) -> Iterator[Run]:
    """Split a string column into runs of neighbouring rows; a null counts as an empty text."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, min(first + rows, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1))
        yield Run(first, last - first, data[ends[first]:ends[last]], ends[first:last + 1] - ends[first])
        first = last


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any of them can pick a bucket."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def fold_table(separators: bytes) -> np.ndarray:
    """Byte values after lower-casing A-Z; 0 for separators, which end words."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[list(separators)] = 0
    return table


#: Words end at white space only, or at any ASCII character other than letters and digits.
AT_SPACE = fold_table(b" \t\n\v\f\r\0")
AT_PUNCTUATION = fold_table(bytes(c for c in range(128) if not chr(c).isalnum()))


def stretch_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each stretch ``values[start:end]``, equal wherever an equal stretch stands.

    It is a difference of running sums of ``value * base ** position``, shifted back to
    position 0, so all stretches are hashed by a few array operations.
    """
    size = 1 << max(20, len(values).bit_length())
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_BASE, size)[:len(values)], out=sums[1:])
    return (sums[end] - sums[start]) * _powers(_INVERSE, size)[start]


def words(run: Run, fold: np.ndarray) -> Words:
    """The words of a run, hashed from their folded bytes."""
    folded = fold[run.data]
    inside = np.zeros(len(folded) + 1, bool)
    inside[:-1] = folded != 0
    before = np.zeros(len(folded) + 1, bool)
    before[1:] = inside[:-1]
    breaks = np.zeros(len(folded) + 1, bool)
    breaks[run.starts] = True
    start = np.flatnonzero(inside & (~before | breaks))
    end = np.flatnonzero(before & (~inside | breaks))
    return Words(start, end, mixed(stretch_hashes(folded, start, end)), np.searchsorted(start, run.starts))
