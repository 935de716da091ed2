"""Suffix arrays, longest common prefix (LCP) arrays and sorted-run merges, vectorized with NumPy."""

from collections.abc import Sequence

import numpy as np

from ledgerflow.llm.arrays import mark_group_starts, sliding_uint64


def _sort_suffixes_by_key(
    keys: np.ndarray, suffixes: np.ndarray, index_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by (key, suffix), packing each pair into a single int64 when it fits."""
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.lexsort((suffixes, keys))
        return keys[order], suffixes[order]
    packed = (keys << index_bits) | suffixes
    packed.sort()
    return packed >> index_bits, packed & (2**index_bits - 1)


def build_suffix_array(data: bytes, depth: int) -> np.ndarray:
    """Return suffix positions sorted by their first ``depth`` bytes, breaking ties by position.

    Uses Larsson-Sadakane prefix doubling: suffixes with the same prefix are ranked by the first
    index of their group, and each pass sorts only the groups that still contain ties.
    """
    size = len(data)
    index_bits = size.bit_length()
    suffix_array = np.arange(size)
    ranks = np.zeros(size + depth, np.int32)
    prefix_length = min((63 - index_bits) // 8, depth)
    keys = (
        sliding_uint64(data)[:size].byteswap() >> np.uint64(64 - 8 * prefix_length)
    ).view(np.int64)
    slots, suffixes = np.arange(size), np.arange(size)
    while len(slots):
        keys, suffixes = _sort_suffixes_by_key(keys, suffixes, index_bits)
        suffix_array[slots] = suffixes
        if prefix_length == depth:
            break
        is_group_start = mark_group_starts(keys)
        group_starts = np.maximum.accumulate(slots * is_group_start)
        ranks[suffixes] = group_starts + 1
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        step = min(prefix_length, depth - prefix_length)
        keys = (group_starts[is_tied] << index_bits) | ranks[suffixes + step]
        prefix_length += step
    return suffix_array


def _common_prefix_lengths(
    data: bytes, left: np.ndarray, right: np.ndarray, limit: int
) -> np.ndarray:
    """Return the common prefix length in bytes for each pair of positions, capped at ``limit``."""
    chunks = sliding_uint64(data)
    max_lengths = np.minimum(len(data) - np.maximum(left, right), limit)
    prefix_lengths = max_lengths.copy()
    active = np.flatnonzero(max_lengths)
    for offset in range(0, limit, 8):
        diff_bits = chunks[left[active] + offset] ^ chunks[right[active] + offset]
        is_mismatch = diff_bits != 0
        mismatch_bits = diff_bits[is_mismatch]
        trailing_zeros = np.bitwise_count(
            ~mismatch_bits & (mismatch_bits - np.uint64(1))
        ).astype(np.int64)
        prefix_lengths[active[is_mismatch]] = offset + trailing_zeros // 8
        active = active[~is_mismatch]
        active = active[max_lengths[active] > offset + 8]
    return np.minimum(prefix_lengths, max_lengths)


def build_lcp_array(data: bytes, suffix_array: np.ndarray, limit: int) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in ``suffix_array``, up to ``limit``.

    As in Kasai's algorithm, suffixes are processed in text order: dropping the first byte of two
    adjacent suffixes shortens their common prefix by one. Only the last pair in each such chain
    needs to be compared directly.
    """
    positions = np.arange(len(data))
    predecessors = np.empty_like(suffix_array)
    predecessors[suffix_array] = np.append(len(data), suffix_array[:-1])
    symbols = np.frombuffer(data + b"\0", np.uint8)
    continues_chain = (np.diff(predecessors, append=-1) == 1) & (
        symbols[:-1] == symbols[predecessors]
    )
    chain_ends = np.flatnonzero(~continues_chain)
    match_ends = chain_ends + _common_prefix_lengths(
        data, chain_ends, predecessors[chain_ends], limit
    )
    return np.minimum(
        np.repeat(match_ends, np.diff(chain_ends, prepend=-1)) - positions, limit
    )[suffix_array]


def _merge_sorted_runs(runs: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys of all runs and a mask of those found in multiple runs."""
    if len(runs) == 1:
        return runs[0], np.zeros(len(runs[0]), bool)
    left_keys, left_is_duplicate = _merge_sorted_runs(runs[: len(runs) // 2])
    right_keys, right_is_duplicate = _merge_sorted_runs(runs[len(runs) // 2 :])
    positions = np.searchsorted(left_keys, right_keys)
    is_new = left_keys[np.minimum(positions, len(left_keys) - 1)] != right_keys
    left_is_duplicate[positions[~is_new]] = True
    return (
        np.insert(left_keys, positions[is_new], right_keys[is_new]),
        np.insert(left_is_duplicate, positions[is_new], right_is_duplicate[is_new]),
    )


def flag_duplicates_across_runs(runs: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Return one mask per run, flagging the keys that also occur in another run.

    Each run must be sorted, non-empty and free of duplicate keys.
    """
    keys, is_duplicate = _merge_sorted_runs(runs)
    return [is_duplicate[np.searchsorted(keys, run)] for run in runs]
