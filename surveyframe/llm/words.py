"""Words and fixed-length windows of many texts at once, as 64-bit hashes.

The functions work on the UTF-8 bytes of a whole Arrow column, so a text costs
a few nanoseconds a byte whatever its length. Two different words or windows
share a hash with a probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# White space between words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = b" \t\n\x0b\x0c\r"

IS_SPACE = np.isin(np.arange(256), np.frombuffer(SPACES, np.uint8))
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


class Words(NamedTuple):
    """hashes, first and end byte of each word, and the first word of each text (one more entry than texts)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def slices(batch: pa.RecordBatch, column: str, limit: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts hold about ``limit`` bytes, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total, at = np.cumsum(sizes, dtype=np.int64), 0
    while at < len(sizes):
        end = int(np.searchsorted(total, (total[at - 1] if at else 0) + limit, side="right"))
        yield batch.slice(at, max(1, end - at))
        at = max(at + 1, end)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and where each begins; a null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    values = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return values[bounds[0]:bounds[-1]], bounds - bounds[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _weights(length: int) -> np.ndarray:
    return mix(np.arange(1, length + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def find_words(data: np.ndarray, bounds: np.ndarray, lower: bool = False) -> Words:
    """The white-space separated words of each text; ``lower`` folds A-Z first."""
    inside = ~IS_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = bounds[:-1][bounds[:-1] < len(data)]
    begins[heads] = inside[heads]
    final = inside.copy()
    final[:-1] &= ~inside[1:] | begins[1:]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(final) + 1
    first = np.searchsorted(starts, bounds)
    if not len(starts):
        return Words(np.empty(0, np.uint64), starts, ends, first)
    values = np.where(inside, (LOWER[data] if lower else data).astype(np.uint64) + np.uint64(1), np.uint64(0))[starts[0]:]
    spans = np.diff(starts, append=len(data))
    within = np.arange(len(values)) - np.repeat(starts - starts[0], spans)
    sums = np.add.reduceat(values * _weights(int(spans.max()))[within], starts - starts[0])
    return Words(mix(sums), starts, ends, first)


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left = left * np.uint64(0x9E3779B97F4A7C15)
    return ((left ^ (left >> np.uint64(29))) + right) * np.uint64(0xD6E8FEB86659FD93)


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive values; windows over a text's end are left to the caller."""
    if len(values) < size:
        return np.empty(0, np.uint64)
    count, width, power, whole, done = len(values) - size + 1, 1, values, None, 0
    while True:
        if size & width:
            part = power[done:done + count]
            whole = part if whole is None else _join(whole, part)
            done += width
        if 2 * width > size:
            return mix(whole)
        power, width = _join(power[:-width], power[width:]), 2 * width


def window_starts(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a window of ``size`` values fits in its text, and the number of that text."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    texts = np.repeat(np.arange(len(counts)), counts)
    return np.arange(counts.sum()) + np.repeat(first[:-1] - np.cumsum(counts) + counts, counts), texts


def sliding(ufunc: np.ufunc, values: np.ndarray, reach: int) -> np.ndarray:
    """Minimum or maximum of every ``reach`` consecutive values."""
    whole, width = values, 1
    while 2 * width <= reach:
        whole, width = ufunc(whole[:-width], whole[width:]), 2 * width
    return ufunc(whole[:len(whole) - (reach - width)], whole[reach - width:])
