"""Find sampled hashes that occur at more than one position in the corpus.

Most text is unique, so the deduplication operators first sample hashes with no false negatives,
then run the expensive matching only where a sample is duplicated.

Samples are shuffled to bounded-size buckets as packed blocks rather than individual rows. If there
are too many buckets for a batch to fill a block for each, the shuffle runs in multiple stages. A
hash that repeats within a batch is flagged as a known duplicate, and only one representative is
routed to its bucket. This limits skew: a frequent passage adds one entry per batch to that bucket
instead of one per document.
"""

from collections.abc import Callable, Iterable, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import (
    mark_group_starts,
    lengths_to_offsets,
    runs,
    sliding_argmin,
    window_starts,
)
from ledgerflow.llm.batches import (
    Columns,
    flatten_lists,
    map_batches,
    map_groups,
    to_numpy,
    slices,
)

_SAMPLE_BATCH_BYTES = 2**17
_PACK_BATCH_BYTES = 2**23
_SAMPLES_PER_BUCKET = 500_000
_FAN_OUT = 4096
_ENTRY_TYPES = {
    "owner": "long",
    "start": "int",
    "length": "int",
    "residue": "int",
    "known": "boolean",
    "offset": "int",
}
_BLOCK_SCHEMA = "bucket long, " + ", ".join(
    f"{name} array<{dtype}>" for name, dtype in _ENTRY_TYPES.items()
)


class Samples(NamedTuple):
    """Sampled hashes, each covering ``length`` positions from ``start`` in the text ``owner``."""

    hash: np.ndarray
    owner: np.ndarray
    start: np.ndarray
    length: np.ndarray

    @classmethod
    def joined(cls, parts: Iterable["Samples"]) -> "Samples":
        """Concatenate the samples in ``parts``. At least one part is required."""
        return cls(*map(np.concatenate, zip(*parts)))

    def take(self, rows: np.ndarray) -> "Samples":
        """Select samples by index array or boolean mask."""
        return Samples(*(column[rows] for column in self))


Sampler = Callable[[pa.RecordBatch], Samples]


def find_anchor_runs(
    ngram_hashes: np.ndarray, offsets: np.ndarray, window: int, ngram_size: int
) -> Samples:
    """Find runs of consecutive windows with the same anchor, using text indices as ``owner``.

    ``ngram_hashes`` holds the hash of every n-gram in the concatenated texts, which are delimited
    by ``offsets``. A window's anchor is its minimizer (smallest n-gram hash), so equal windows have
    equal anchors. A run whose anchor occurs more than once may repeat internally, so it gets a
    second, zero-length sample to mark it as a duplicate candidate.
    """
    starts = window_starts(offsets, window)
    anchor_positions = sliding_argmin(ngram_hashes, window - ngram_size + 1)[starts]
    anchors = ngram_hashes[anchor_positions]
    text_ids = np.repeat(
        np.arange(len(offsets) - 1), np.maximum(np.diff(offsets) - window + 1, 0)
    )
    run_starts, lengths = runs(anchors, text_ids)
    periodic_starts = run_starts[
        anchor_positions[run_starts] != anchor_positions[run_starts + lengths - 1]
    ]
    run_starts = np.append(run_starts, periodic_starts + 1)
    lengths = np.append(lengths, np.zeros_like(periodic_starts))
    return Samples(
        anchors[run_starts],
        text_ids[run_starts],
        starts[run_starts] - offsets[text_ids[run_starts]],
        lengths,
    )


def _has_duplicate_hash(
    hashes: np.ndarray, owners: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Flag samples whose hash also occurs at another position. Input must be sorted by hash."""
    run_starts, lengths = runs(hashes)
    cumulative_counts = lengths_to_offsets(mark_group_starts(hashes, owners, starts))
    return np.repeat(
        cumulative_counts[run_starts + lengths] - cumulative_counts[run_starts] > 1,
        lengths,
    )


def _blocks(
    entries: Mapping[str, np.ndarray], bucket_ids: np.ndarray, span: int
) -> Columns:
    """Pack entries into list columns, with one row per range of ``span`` destination buckets."""
    group_ids, bucket_offsets = np.divmod(bucket_ids, span)
    order = np.lexsort((entries["owner"], group_ids))
    run_starts, lengths = runs(group_ids[order])
    list_offsets = lengths_to_offsets(lengths).astype(np.int32)
    columns = {**entries, "offset": bucket_offsets.astype(np.int32)}
    list_columns = {
        name: pa.ListArray.from_arrays(list_offsets, values[order])
        for name, values in columns.items()
    }
    return {"bucket": group_ids[order][run_starts] * span, **list_columns}


def _entries(blocks: pa.Table) -> dict[str, np.ndarray]:
    return {name: to_numpy(pc.list_flatten(blocks[name])) for name in _ENTRY_TYPES}


def _pack_samples(
    sample: Sampler, buckets: int, span: int, batch: pa.RecordBatch
) -> Columns:
    samples = Samples.joined(map(sample, slices(batch, "text", _SAMPLE_BATCH_BYTES)))
    samples = samples.take(np.lexsort((samples.start, samples.owner, samples.hash)))
    samples = samples.take(
        mark_group_starts(samples.hash, samples.owner, samples.start)
    )
    position_keys = (samples.owner + samples.start).view(np.uint64)
    partition_keys = np.where(
        mark_group_starts(samples.hash), samples.hash >> np.uint64(24), position_keys
    )
    entries = {
        "owner": samples.owner,
        "start": samples.start.astype(np.int32),
        "length": samples.length.astype(np.int32),
        "residue": samples.hash.astype(np.int32),
        "known": _has_duplicate_hash(samples.hash, samples.owner, samples.start),
    }
    return _blocks(entries, (partition_keys % np.uint64(buckets)).view(np.int64), span)


def _repack_blocks(span: int, blocks: pa.Table) -> Columns:
    entries = _entries(blocks)
    return _blocks(entries, to_numpy(blocks["bucket"])[0] + entries["offset"], span)


def _find_duplicates_in_bucket(blocks: pa.Table) -> Columns:
    entries = _entries(blocks)
    order = np.argsort(entries["residue"])
    is_duplicate = entries["known"].copy()
    is_duplicate[order] |= _has_duplicate_hash(
        *(entries[name][order] for name in ("residue", "owner", "start"))
    )
    return {name: column[is_duplicate] for name, column in entries.items()}


def find_duplicate_samples(
    texts: DataFrame, sample: Sampler, expected_samples: int
) -> DataFrame:
    """Return ``owner``, ``start`` and ``length`` for samples whose hash also occurs elsewhere.

    There are no false negatives. Within a bucket, hashes are truncated to a 32-bit ``residue``, so
    collisions cause a few false positives. Samples from duplicate rows may appear more than once.
    """
    shuffle_partitions = int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    buckets = max(shuffle_partitions, expected_samples // _SAMPLES_PER_BUCKET)
    span = 1
    while buckets > span * _FAN_OUT:
        span *= _FAN_OUT
    pack_batch = partial(_pack_samples, sample, buckets, span)
    blocks = map_batches(texts, pack_batch, _BLOCK_SCHEMA, max_bytes=_PACK_BATCH_BYTES)
    while span > 1:
        salted_blocks = blocks.withColumn(
            "share", F.pmod(F.xxhash64("residue", "owner"), span)
        )
        span //= _FAN_OUT
        blocks = map_groups(
            salted_blocks,
            ["bucket", "share"],
            partial(_repack_blocks, span),
            _BLOCK_SCHEMA,
        )
    schema = "owner long, start int, length int, residue int"
    return map_groups(blocks, ["bucket"], _find_duplicates_in_bucket, schema)


def flatten_shared_runs(
    shared_runs: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a batch's ``shared`` column into arrays of row indices, starts and lengths."""
    entries, offsets = flatten_lists(shared_runs)
    row_indices = np.repeat(np.arange(len(shared_runs)), np.diff(offsets))
    return row_indices, *(
        to_numpy(entries.field(name)).astype(np.int64) for name in ("start", "length")
    )


def with_shared_runs(texts: DataFrame, duplicate_samples: DataFrame) -> DataFrame:
    """Inner join texts on ``doc_key`` to their duplicate samples, collected as ``shared``."""
    samples_by_doc = duplicate_samples.groupBy(F.col("owner").alias("doc_key")).agg(
        F.collect_list(F.struct("start", "length", "residue")).alias("shared")
    )
    return texts.join(samples_by_doc, "doc_key")
