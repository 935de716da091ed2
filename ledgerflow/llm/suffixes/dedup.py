"""Find all byte substrings of a given length that occur more than once in a corpus.

Suffixes are sharded by their anchor, the smallest n-gram hash within that length, so equal
substrings are co-located. Suffixes with a unique anchor cannot be duplicates and are filtered out.
Consecutive suffixes with the same anchor are shuffled together as one segment. Each shard sorts its
suffixes and detects duplicates as adjacent suffixes with a long common prefix.

To handle skew, hot anchors are salted across as many shards as needed. Those shards emit their
distinct substrings as sorted runs of 128-bit digests, which are merged using binary search.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import (
    bounded_slices,
    split_segments,
    hash_ngrams,
    merge_spans,
    lengths_to_offsets,
)
from ledgerflow.llm.batches import (
    Columns,
    flatten_lists,
    map_batches,
    map_groups,
    to_numpy,
    to_utf8_bytes,
)
from ledgerflow.llm.corpus import (
    select_keyed_texts,
    count_text_bytes,
    join_on_document_key,
)
from ledgerflow.llm.sharing import (
    Samples,
    find_anchor_runs,
    flatten_shared_runs,
    find_duplicate_samples,
    with_shared_runs,
)
from ledgerflow.llm.storage import store, store_result
from ledgerflow.llm.suffixes.shards import (
    SHARD_RESULT_SCHEMA,
    SPAN_SCHEMA,
    merge_runs,
    search_shard,
)
from ledgerflow.operators.lookup import lookup_join
from ledgerflow.sources.scratch import scratch_scope

SHARD_BYTES = 2**20

_SUFFIXES_PER_HASH_CHUNK = 2**17
_SUFFIXES_PER_SEGMENT = 4096
# Maximum fraction of a shard that one anchor may fill before it is salted.
_ANCHOR_FRACTION = 1 / 8


def _ngram_size(length: int) -> int:
    return max(1, length // 4)


def _sample_anchors(length: int, batch: pa.RecordBatch) -> Samples:
    """Sample anchors, hashing in overlapping chunks to bound memory without missing any suffix."""
    texts = to_utf8_bytes(batch["text"])
    doc_keys = to_numpy(batch["doc_key"])
    suffix_counts = np.maximum(np.array(list(map(len, texts))) - length + 1, 1)
    text_ids, starts, suffix_counts = split_segments(
        suffix_counts, _SUFFIXES_PER_HASH_CHUNK
    )
    parts = []
    for rows in bounded_slices(suffix_counts, _SUFFIXES_PER_HASH_CHUNK):
        chunk_ranges = zip(
            text_ids[rows],
            starts[rows],
            starts[rows] + suffix_counts[rows] + length - 1,
        )
        chunks = [texts[row][begin:end] for row, begin, end in chunk_ranges]
        ngram_hashes = hash_ngrams(
            np.frombuffer(b"".join(chunks), np.uint8), _ngram_size(length)
        )
        samples = find_anchor_runs(
            ngram_hashes,
            lengths_to_offsets(list(map(len, chunks))),
            length,
            _ngram_size(length),
        )
        chunk_ids = rows.start + samples.owner
        parts.append(
            samples._replace(
                owner=doc_keys[text_ids[chunk_ids]],
                start=starts[chunk_ids] + samples.start,
            )
        )
    return Samples.joined(parts)


def _extract_segments(length: int, batch: pa.RecordBatch) -> Columns:
    texts = to_utf8_bytes(batch["text"])
    text_ids, starts, suffix_counts = flatten_shared_runs(batch["shared"])
    max_suffixes = np.array(list(map(len, texts)))[text_ids] - length + 1 - starts
    run_ids, offsets, suffix_counts = split_segments(
        np.minimum(suffix_counts, max_suffixes), _SUFFIXES_PER_SEGMENT
    )
    text_ids, starts = text_ids[run_ids], starts[run_ids] + offsets
    stops = starts + suffix_counts + length - 1
    return {
        "doc_id": batch["doc_id"].take(text_ids),
        "doc_key": batch["doc_key"].take(text_ids),
        "anchor": pc.list_flatten(batch["shared"]).field("residue").take(run_ids),
        "start": starts,
        "text": [
            texts[row][begin:end] for row, begin, end in zip(text_ids, starts, stops)
        ],
    }


def _search_shards(segments: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Shard segments by anchor, salting hot anchors, and search each shard for duplicates."""
    max_anchor_bytes = _ANCHOR_FRACTION * shard_bytes
    anchor_sizes = store(
        segments.groupBy("anchor").agg(F.sum(F.length("text")).alias("bytes"))
    )
    total_bytes, salted_bytes = anchor_sizes.selectExpr(
        "coalesce(sum(bytes), 1)",
        f"coalesce(sum(bytes) FILTER (WHERE bytes > {max_anchor_bytes}), 1)",
    ).first()
    n_shards, n_buckets = (
        math.ceil(size / shard_bytes) for size in (total_bytes, salted_bytes / 2)
    )

    hot_anchors = anchor_sizes.selectExpr(
        "anchor", f"ceil(bytes / {max_anchor_bytes}) AS parts"
    ).where("parts > 1")
    sharded_segments = lookup_join(segments, store(hot_anchors), ["anchor"]).selectExpr(
        "doc_id",
        "doc_key",
        "start",
        "text",
        "parts IS NOT NULL AS is_spread",
        f"pmod(xxhash64(anchor, pmod(xxhash64(doc_key, start), parts)), {n_shards}) AS shard",
    )
    return map_groups(
        sharded_segments,
        ["shard"],
        partial(search_shard, length, n_buckets),
        SHARD_RESULT_SCHEMA,
    )


def find_repeated_bytes(
    documents: DataFrame, length: int = 400, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return spans that together cover exactly the duplicate substrings of ``length`` bytes.

    Each row has ``doc_id``, ``doc_key`` and a byte range from ``start`` to ``stop`` (exclusive).
    """
    if length < 1:
        raise ValueError("a string needs at least one byte")
    texts = select_keyed_texts(documents)
    expected_samples = 2 * count_text_bytes(texts) // (length - _ngram_size(length) + 2)
    with scratch_scope(documents.sparkSession):
        duplicate_samples = find_duplicate_samples(
            texts, partial(_sample_anchors, length), expected_samples
        )
        segments = store(
            map_batches(
                with_shared_runs(texts, duplicate_samples),
                partial(_extract_segments, length),
                "doc_id long, doc_key long, anchor int, start int, text binary",
            )
        )
        results = store(_search_shards(segments, length, shard_bytes))
        intra_shard_spans = results.where("bucket IS NULL").select(F.inline("spans"))
        cross_shard_spans = map_groups(
            results.where("bucket IS NOT NULL"), ["bucket"], merge_runs, SPAN_SCHEMA
        )
        return store_result(intra_shard_spans.unionByName(cross_shard_spans))


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    texts = to_utf8_bytes(batch["text"])
    sizes = list(map(len, texts))
    spans, offsets = flatten_lists(batch["spans"])
    starts = to_numpy(spans.field("start"))
    stops = to_numpy(spans.field("stop"))
    removed_spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    for row in np.flatnonzero(np.diff(offsets)):
        span_slice = slice(*offsets[row : row + 2])
        merged_starts, merged_stops = (
            bounds.tolist()
            for bounds in merge_spans(starts[span_slice], stops[span_slice])
        )
        removed_spans[row] = list(zip(merged_starts, merged_stops))
        retained_spans = zip([0, *merged_stops], [*merged_starts, sizes[row]])
        texts[row] = b"".join(texts[row][left:right] for left, right in retained_spans)
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": sizes,
        "removed": removed_spans,
        "kept": texts,
    }


def remove_repeated_bytes(
    documents: DataFrame, length: int = 400, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first and any that overlap within a document. Returns
    one row per input row with ``doc_id``, ``n_bytes``, the merged ``removed`` spans and the ``kept``
    bytes, which may contain partial multi-byte characters.

    Null text is treated as empty, and a null ID as a regular ID. Duplicate rows count as a single
    document and are not deduplicated against each other. Other columns are ignored.
    """
    spans = (
        find_repeated_bytes(documents, length, shard_bytes)
        .groupBy("doc_id", "doc_key")
        .agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    )
    return map_batches(
        join_on_document_key(select_keyed_texts(documents), spans),
        _remove_spans,
        "doc_id long, n_bytes long, removed array<struct<start int, stop int>>, kept binary",
    )
