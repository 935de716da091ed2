"""NumPy utilities for ragged arrays, rolling hashes and sliding-window minima."""

from collections.abc import Iterator

import numpy as np

# The multipliers of the SplitMix64 finalizer, and the odd base of the rolling hash.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_HASH_BASE = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer so that any subset of bits can serve as a hash."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices of the given ranges into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def mark_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal rows."""
    starts = np.flatnonzero(mark_group_starts(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    if not len(starts):
        return starts, stops
    order = np.argsort(starts)
    starts = starts[order]
    max_stops = np.maximum.accumulate(stops[order])
    has_gap = starts[1:] > max_stops[:-1]
    return starts[np.append(True, has_gap)], max_stops[np.append(has_gap, True)]


def split_segments(
    lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chunk segments by ``max_length``; return each chunk's segment, relative offset and length."""
    chunk_counts = np.maximum(-(-lengths // max_length), 0)
    segment_indices = np.repeat(np.arange(len(lengths)), chunk_counts)
    offsets = max_length * concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    return (
        segment_indices,
        offsets,
        np.minimum(lengths[segment_indices] - offsets, max_length),
    )


def bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most ``max_size``; an oversized item gets its own."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1, int(find_segment_indices(offsets, offsets[start] + max_size))
        )
        yield slice(start, stop)
        start = stop


def sliding_uint64(data: bytes) -> np.ndarray:
    """Read a zero-padded little-endian uint64 at every byte offset, including ``len(data)``."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)


def hash_ngrams(values: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` values in a logarithmic number of passes."""
    if len(values) < length:
        return np.empty(0, np.uint64)
    values = values.astype(np.uint64, copy=False)
    hashes, current_length = values, 1
    for bit in f"{length:b}"[1:]:
        doubled = hashes[:-current_length] * np.uint64(
            pow(_HASH_BASE, current_length, 2**64)
        )
        doubled += hashes[current_length:]
        hashes = doubled
        current_length = 2 * current_length
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_HASH_BASE)
            hashes += values[current_length:]
            current_length += 1
    return mix64(hashes)


def window_starts(offsets: np.ndarray, length: int) -> np.ndarray:
    """Return the start of every window of ``length`` values that fits within a single segment."""
    return concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - length + 1, 0))


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window of size ``width``.

    Hashes are compared by their upper 32 bits and ties go to the leftmost, so identical windows
    select the same relative position wherever they occur.
    """
    index_mask = np.uint64(0xFFFFFFFF)
    minima = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & index_mask).view(np.int64)
