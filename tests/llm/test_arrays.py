"""Tests for the vectorized primitives against naive reference implementations."""

import re
from fractions import Fraction
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.llm.arrays import (
    hash_ngrams,
    merge_spans,
    lengths_to_offsets,
    sliding_argmin,
)
from ledgerflow.llm.jaccard.metric import SetSpace, find_component_roots
from ledgerflow.llm.packing import pack_best_fit
from ledgerflow.llm.suffixes.suffix_array import (
    build_lcp_array,
    flag_duplicates_across_runs,
    build_suffix_array,
)
from ledgerflow.llm.words import Words

deterministic_settings = settings(database=None, deadline=None, derandomize=True)
repetitive_bytes = st.lists(st.sampled_from(b"\0ab\xff"), min_size=1, max_size=120).map(
    bytes
)


@deterministic_settings
@given(st.lists(st.text("ab \n\0é", max_size=90), max_size=5))
def test_word_hashes_match_iff_words_are_equal(texts):
    encoded = [text.encode() for text in [*texts, "x" * 40 + "a", "x" * 40 + "b"]]
    words = Words(encoded)
    actual = words.take(slice(None))
    assert actual == [
        word for text in encoded for word in re.findall(rb"[^ \n]+", text)
    ]
    assert words.counts.tolist() == [len(text.split()) for text in encoded]
    assert (
        len(set(zip(actual, words.hashes())))
        == len(set(actual))
        == len(set(words.hashes()))
    )


@deterministic_settings
@given(repetitive_bytes, st.integers(1, 12))
def test_ngram_hashes_match_iff_ngrams_are_equal(data, length):
    ngrams = [data[i : i + length] for i in range(len(data) - length + 1)]
    hashes = hash_ngrams(np.frombuffer(data, np.uint8), length)
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


@deterministic_settings
@given(st.lists(st.integers(0, 5), max_size=40), st.integers(1, 9))
def test_sliding_argmin_returns_leftmost_minimum(values, width):
    windows = [range(i, i + width) for i in range(len(values) - width + 1)]
    actual = sliding_argmin(np.array(values, np.uint64) << np.uint64(32), width)
    assert actual.tolist() == [
        min(window, key=values.__getitem__) for window in windows
    ]


def test_merges_adjacent_and_overlapping_spans():
    starts, stops = merge_spans(np.array([9, 0, 2, 5]), np.array([12, 5, 3, 7]))
    assert (starts.tolist(), stops.tolist()) == ([0, 9], [7, 12])


@deterministic_settings
@given(repetitive_bytes, st.integers(1, 3), st.integers(1, 60))
def test_suffix_and_lcp_arrays_match_reference(pattern, repeats, depth):
    data = pattern * repeats
    suffix_array = build_suffix_array(data, depth)
    prefixes = [data[i : i + depth] for i in suffix_array]
    full_prefixes = [prefix for prefix in prefixes if len(prefix) == depth]
    assert sorted(suffix_array) == list(range(len(data))) and full_prefixes == sorted(
        full_prefixes
    )
    expected_lcp = [len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)]
    assert build_lcp_array(data, suffix_array, depth).tolist() == expected_lcp
    assert expected_lcp.count(depth) == len(full_prefixes) - len(set(full_prefixes))


@deterministic_settings
@given(st.lists(st.sets(st.integers(0, 30), min_size=1), min_size=1, max_size=7))
def test_flags_duplicate_keys_across_sorted_runs(runs):
    actual = flag_duplicates_across_runs([np.array(sorted(run)) for run in runs])
    expected = [
        [sum(key in other for other in runs) > 1 for key in sorted(run)] for run in runs
    ]
    assert [flags.tolist() for flags in actual] == expected


def test_recursive_metric_join_finds_all_similar_pairs():
    rng = np.random.default_rng(0)
    # Overlapping ranges form chains of similar sets, so every split separates some similar pairs.
    sets = [
        set(range(start, start + rng.integers(30, 50)))
        for start in rng.integers(0, 150, 400)
    ]
    elements = np.array([element for members in sets for element in members])
    adjacency = SetSpace(
        elements, lengths_to_offsets(list(map(len, sets))), Fraction(17, 20)
    ).links()
    assert adjacency.tolist() == [
        [
            left is not right and 20 * len(left & right) >= 17 * len(left | right)
            for right in sets
        ]
        for left in sets
    ]


def test_shuffled_chain_forms_one_connected_component():
    chain = np.random.default_rng(0).permutation(np.arange(1, 60))
    adjacency = np.zeros((60, 60), bool)
    adjacency[chain[1:], chain[:-1]] = adjacency[chain[:-1], chain[1:]] = True
    assert find_component_roots(adjacency).tolist() == [0] + [1] * 59


def test_best_fit_selects_fullest_bin_with_capacity():
    bins, offsets, bin_loads = pack_best_fit(np.array([6, 7, 3, 4, 1]), capacity=10)
    assert bins.tolist() == [0, 1, 1, 0, 2]
    assert (offsets.tolist(), bin_loads.tolist()) == ([0, 0, 7, 6, 0], [10, 10, 1])
