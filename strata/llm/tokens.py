"""Words of many texts at once, as numpy arrays of 64-bit hashes.

The functions work on Arrow string columns inside Spark tasks.  A word is a run
of bytes other than ASCII white space.  Equal words get equal hashes in every
task and run, so hashes can be shuffled and joined in place of the words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are taken in slices of about this many bytes, which bounds memory and stays in cache.
SLICE_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Cut batches into short ones, so that what is made from a batch of texts stays small."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


class Words(NamedTuple):
    """Words of a slice of texts, in order."""

    hashes: np.ndarray
    #: First byte of each word and the byte after its last, within ``data``.
    starts: np.ndarray
    ends: np.ndarray
    #: Text ``i`` holds the words ``first[i]:first[i + 1]``.
    first: np.ndarray
    data: np.ndarray
    #: Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``.
    offsets: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every bit depends on all bits."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def _powers_of(base: int, count: int) -> np.ndarray:
    known = _powers[base]
    if len(known) < count:
        factors = np.full(max(count, SLICE_BYTES), base, np.uint64)
        factors[0] = 1
        known = _powers[base] = np.multiply.accumulate(factors)
    return known[:count]


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets) of slices of whole texts; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def split_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Find and hash the words of the texts that ``offsets`` marks in ``data``."""
    if lower:
        data = lower_ascii(data)
    inside = (data != 32) & ((data < 9) | (data > 13))
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    starts = np.flatnonzero(inside & (~before[:-1] | edge[:-1]))
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    ends = np.flatnonzero(inside & (~after[1:] | edge[1:])) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers_of(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers_of(_INVERSE, len(data) + 1)[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), data, offsets)


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``size`` words that lies in one text; return the hashes and each text's first one."""
    count = len(hashes) - size + 1
    lengths = np.maximum(np.diff(first) - size + 1, 0)
    begins = np.concatenate(([0], np.cumsum(lengths)))
    if count <= 0:
        return np.zeros(0, np.uint64), begins
    total = np.zeros(count, np.uint64)
    for step in range(size):
        total = total * np.uint64(_BASE) + hashes[step : step + count]
    inside = np.zeros(len(hashes) + 1, np.int64)
    has = lengths > 0
    inside[first[:-1][has]] += 1
    np.subtract.at(inside, first[:-1][has] + lengths[has], 1)
    return mix(total[np.cumsum(inside)[:count] > 0]), begins


def rows_of(first: np.ndarray) -> np.ndarray:
    """The text number of each item, given where each text's items begin."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def span_hashes(hashes: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Hash the words ``low[i]:high[i]`` for each i."""
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _powers_of(_BASE, len(hashes)), out=sums[1:])
    return mix((sums[high] - sums[low]) * _powers_of(_INVERSE, len(hashes) + 1)[low])
