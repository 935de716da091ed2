"""Find duplicate substrings within a shard, and merge sorted digest runs across shards."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ledgerflow.llm.arrays import lengths_to_offsets, concat_ranges, runs, window_starts
from ledgerflow.llm.batches import Columns, flatten_lists, to_numpy, to_utf8_bytes
from ledgerflow.llm.suffixes.suffix_array import (
    build_lcp_array,
    flag_duplicates_across_runs,
    build_suffix_array,
)

SPAN_SCHEMA = "doc_id long, doc_key long, start int, stop int"
# Each shard returns one row of duplicate spans, plus one row per bucket with a sorted digest run.
# In bucket rows, `spans` locates the substrings that are unique within the shard and `ranks` holds
# their indices in the run.
SHARD_RESULT_SCHEMA = (
    f"bucket int, digests binary, ranks array<int>, spans array<struct<{SPAN_SCHEMA}>>"
)


class _Shard:
    """Index of the ``length``-byte windows in a shard's segments, with duplicates flagged.

    Segment texts are deduplicated before building the suffix array and weighted by their counts.
    """

    def __init__(self, segments: pa.Table, length: int) -> None:
        segment_keys = np.column_stack(
            [to_numpy(segments[name]) for name in ("doc_key", "start")]
        )
        unique_indices = np.unique(segment_keys, axis=0, return_index=True)[1]
        (self._segments,) = segments.take(unique_indices).combine_chunks().to_batches()
        self._length = length

        encoded = self._segments["text"].dictionary_encode()
        texts = to_utf8_bytes(encoded.dictionary)
        text_ids = to_numpy(encoded.indices)
        self._copies = np.bincount(text_ids)
        self._rows_by_text = np.argsort(text_ids, kind="stable")
        self._data = b"".join(texts)
        self._offsets = lengths_to_offsets(list(map(len, texts)))

        suffix_array = build_suffix_array(self._data, length)
        substring_ids = np.empty(len(suffix_array), np.int64)
        substring_ids[suffix_array] = np.cumsum(
            build_lcp_array(self._data, suffix_array, length) < length
        )

        # Per-window arrays: start position, text ID, substring ID and duplicate flag.
        self._starts = window_starts(self._offsets, length)
        self._text = np.repeat(
            np.arange(len(texts)), np.diff(self._offsets) - length + 1
        )
        self._string = substring_ids[self._starts]
        self.repeats = (
            np.bincount(self._string, self._copies[self._text])[self._string] > 1
        )

    def _rows(self, text_ids: np.ndarray, copy_counts: np.ndarray) -> np.ndarray:
        return self._rows_by_text[
            concat_ranges(lengths_to_offsets(self._copies)[text_ids], copy_counts)
        ]

    def spans(self, run_starts: np.ndarray, run_lengths: np.ndarray) -> pa.StructArray:
        """Convert runs of windows to byte spans in every document that contains their segment."""
        text_ids = self._text[run_starts]
        copy_counts = self._copies[text_ids]
        rows = self._rows(text_ids, copy_counts)
        relative_starts = self._starts[run_starts] - self._offsets[text_ids]
        starts = to_numpy(self._segments["start"])[rows] + np.repeat(
            relative_starts, copy_counts
        )
        stops = starts + np.repeat(run_lengths, copy_counts) + self._length - 1
        id_columns = [self._segments[name].take(rows) for name in ("doc_id", "doc_key")]
        range_columns = [starts.astype(np.int32), stops.astype(np.int32)]
        return pa.StructArray.from_arrays(
            id_columns + range_columns, ["doc_id", "doc_key", "start", "stop"]
        )

    def repeated_spans(self) -> pa.StructArray:
        """Return the spans of substrings that are duplicated within this shard."""
        duplicate_windows = np.flatnonzero(self.repeats)
        run_starts, run_lengths = runs(
            duplicate_windows - np.arange(len(duplicate_windows)),
            self._text[duplicate_windows],
        )
        return self.spans(duplicate_windows[run_starts], run_lengths)

    def spread_strings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted digests of substrings that may be in other shards, and a window for each."""
        text_ids = np.arange(len(self._copies))
        is_salted = to_numpy(self._segments["is_spread"])[
            self._rows(text_ids, np.ones_like(text_ids))
        ]
        windows = np.flatnonzero(is_salted[self._text])
        windows = windows[np.unique(self._string[windows], return_index=True)[1]]
        substrings = (
            self._data[start : start + self._length]
            for start in self._starts[windows].tolist()
        )
        digests = np.array(list(map(xxhash.xxh3_128_digest, substrings)), "S16")
        order = np.argsort(digests)
        return digests[order], windows[order]


def search_shard(length: int, buckets: int, segments: pa.Table) -> Columns:
    """Search a shard for duplicates and return columns matching ``SHARD_RESULT_SCHEMA``.

    The sorted digests are partitioned into ``buckets`` equal-width ranges.
    """
    shard = _Shard(segments, length)
    duplicate_spans = shard.repeated_spans()
    digests, windows = shard.spread_strings()
    bucket_ids = digests.view(">u4")[::4].astype(np.int64) * buckets >> 32
    run_starts, run_lengths = runs(bucket_ids)
    run_bytes = [
        digests[start : start + size].tobytes()
        for start, size in zip(run_starts, run_lengths)
    ]

    unique_indices = np.flatnonzero(~shard.repeats[windows])
    list_offsets = np.searchsorted(unique_indices, lengths_to_offsets(run_lengths))
    ranks = (unique_indices - np.repeat(run_starts, np.diff(list_offsets))).astype(
        np.int32
    )
    spans = pa.concat_arrays(
        [
            duplicate_spans,
            shard.spans(windows[unique_indices], np.ones_like(unique_indices)),
        ]
    )
    return {
        "bucket": [None, *bucket_ids[run_starts]],
        "digests": [None, *run_bytes],
        "ranks": pa.ListArray.from_arrays([0, *list_offsets], ranks),
        "spans": pa.ListArray.from_arrays(
            [0, *len(duplicate_spans) + list_offsets], spans
        ),
    }


def merge_runs(results: pa.Table) -> Columns:
    """Merge a bucket's runs and return spans unique in their shard but duplicated in another."""
    digests = [np.frombuffer(run, "S16") for run in results["digests"].to_pylist()]
    is_duplicate = np.concatenate(flag_duplicates_across_runs(digests))
    ranks, offsets = flatten_lists(results["ranks"])
    run_starts = np.repeat(
        lengths_to_offsets(list(map(len, digests)))[:-1], np.diff(offsets)
    )
    spans = pc.list_flatten(results["spans"]).filter(
        is_duplicate[run_starts + to_numpy(ranks)]
    )
    return {field.name: column for field, column in zip(spans.type, spans.flatten())}
