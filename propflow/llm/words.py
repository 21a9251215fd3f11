"""Words of many texts at once, as numpy arrays over an Arrow text column.

All texts of a column lie in one UTF-8 buffer. Word characters are told apart
by their bytes: every separator used here is an ASCII character, and the bytes
of other characters are all 0x80 or above.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Words are what stands between white space.
NOT_SPACE = ~SPACES
#: Words are runs of digits, lower-case ASCII letters and all non-ASCII characters.
LETTERS = np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])
NOT_NEWLINE = np.arange(256) != 0x0A

_LOW_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and each text's bounds in them; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case, everything else as it is."""
    return np.where((data >= 0x41) & (data <= 0x5A), data + 32, data).astype(np.uint8)


def find_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and each text's bounds in the list of words."""
    inside = table[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def scramble(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    h = h * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    return h


def hash_order(h: np.ndarray) -> np.ndarray:
    """``np.argsort`` for hashes, several times as fast: sorts values that hold a hash's high bits and its place."""
    low = np.uint64((1 << max(1, len(h) - 1).bit_length()) - 1)
    order = (np.sort(h & ~low | np.arange(len(h), dtype=np.uint64)) & low).astype(np.int64)
    ordered = h[order]
    # Now and then two hashes differ in their low bits only.
    return order if (ordered[1:] >= ordered[:-1]).all() else np.argsort(h)


def join_hashes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of each pair (a, b), in this order."""
    return scramble(a * np.uint64(0xC2B2AE3D27D4EB4F) + b)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), "<u8", buffer=padded, strides=(1,))
    length = ends - starts
    h = length.astype(np.uint64)
    left, done = np.arange(len(starts)), 0
    while len(left):
        part = eight[starts[left] + done] & _LOW_BYTES[np.minimum(length[left] - done, 8)]
        h[left] = scramble(h[left] ^ part)
        done += 8
        left = left[length[left] > done]
    return h


def hash_runs(h: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` neighbouring values, by where it starts."""
    total = len(h) - n + 1
    if total <= 0:
        return np.zeros(0, np.uint64)
    out, width, power, size = None, 0, h, 1
    while True:
        if n & size:
            out = power if out is None else join_hashes(out[:len(power) - width], power[width:][:len(out)])
            width += size
        if 2 * size > n:
            return out[:total]
        power = join_hashes(power[:-size], power[size:])
        size *= 2


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, as many as its count."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(counts.sum())


def windows(bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of ``n`` words start that lie within one text, and their number for each text."""
    counts = np.maximum(np.diff(bounds) - n + 1, 0)
    return spread(bounds[:-1], counts), counts


def slices(batches: Iterator[pa.RecordBatch], text: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most_bytes`` of text, one row at least."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        ends, start = np.cumsum(size), 0
        while start < len(size):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
