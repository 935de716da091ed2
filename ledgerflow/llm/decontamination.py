"""Detect benchmark contamination in training text using winnowing.

Documents and benchmark items are both fingerprinted with the minimum k-gram hash of each window.
A window present in both has the same fingerprint at the same offset, so there are no false
negatives. Fingerprint matches are only candidates: each is extended and verified word by word.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import (
    mark_group_starts,
    hash_ngrams,
    find_segment_indices,
    sliding_argmin,
    window_starts,
)
from ledgerflow.llm.batches import Columns, map_batches, to_numpy, to_utf8_bytes
from ledgerflow.llm.corpus import (
    select_keyed_texts,
    join_on_document_key,
    exclude_documents,
)
from ledgerflow.llm.storage import store
from ledgerflow.llm.words import NON_ALPHANUMERIC, Words
from ledgerflow.operators.lookup import lookup_join

# The benchmark fingerprint bit filter is capped at 32 MB. It only serves to reduce the join input.
_FILTER_BITS_PER_FINGERPRINT = 4096
_MAX_FILTER_BITS = 2**28

_FINGERPRINT_SCHEMA = (
    "width int, fingerprint long, place int, before array<binary>, onward array<binary>"
)


def _ngram_length(width: int) -> int:
    return width - width // 3


def _winnow(
    words: Words, hashes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprint positions and hashes for windows of ``width`` words."""
    ngram_hashes = hash_ngrams(hashes, _ngram_length(width))
    positions = sliding_argmin(ngram_hashes, width - _ngram_length(width) + 1)
    positions = positions[window_starts(words.offsets, width)]
    positions = positions[mark_group_starts(positions)]
    return positions, ngram_hashes[positions].view(np.int64)


def _with_context(
    words: Words, width: int, positions: np.ndarray, fingerprints: np.ndarray
) -> Iterator[tuple]:
    """Yield each fingerprint with all words an enclosing window can cover, nearest first."""
    max_lookback = width - _ngram_length(width)
    for row_index, position, fingerprint in zip(
        find_segment_indices(words.offsets, positions), positions, fingerprints
    ):
        start, stop = words.offsets[row_index : row_index + 2]
        left_context = words.take(slice(max(start, position - max_lookback), position))[
            ::-1
        ]
        right_context = words.take(slice(position, min(stop, position + width)))
        yield row_index, width, fingerprint, position - start, left_context, right_context


def _rows_to_columns(rows: Sequence[tuple]) -> tuple[np.ndarray, Columns]:
    names = ("width", "fingerprint", "place", "before", "onward")
    columns = {name: [row[i] for row in rows] for i, name in enumerate(names, 1)}
    return np.array([row[0] for row in rows], np.int64), columns


def _fingerprint_benchmark_items(window: int, batch: pa.RecordBatch) -> Columns:
    words = Words(to_utf8_bytes(batch["text"]), NON_ALPHANUMERIC, lower=True)
    hashes = words.hashes()
    widths = np.minimum(words.counts, window)
    rows = []
    for width in np.unique(widths[widths > 0]).tolist():
        positions, fingerprints = _winnow(words, hashes, width)
        matches_width = widths[find_segment_indices(words.offsets, positions)] == width
        rows += _with_context(
            words, width, positions[matches_width], fingerprints[matches_width]
        )
    row_indices, columns = _rows_to_columns(rows)
    return {"item_id": batch["item_id"].take(row_indices), **columns}


def _fingerprint_documents(
    widths: Sequence[int], bit_filter: Broadcast, batch: pa.RecordBatch
) -> Columns:
    """Emit a null-fingerprint row per document, plus a row per fingerprint passing the filter."""
    words = Words(to_utf8_bytes(batch["text"]), NON_ALPHANUMERIC, lower=True)
    hashes, bits = words.hashes(), bit_filter.value
    rows = [
        (row_index, None, None, None, None, None) for row_index in range(len(batch))
    ]
    for width in widths:
        positions, fingerprints = _winnow(words, hashes, width)
        is_candidate = (
            bits[(fingerprints >> 6) % len(bits)] >> (fingerprints & 63)
        ) & 1 == 1
        rows += _with_context(
            words, width, positions[is_candidate], fingerprints[is_candidate]
        )
    row_indices, columns = _rows_to_columns(rows)
    key_columns = {
        name: batch[name].take(row_indices) for name in ("doc_id", "doc_key")
    }
    return {**key_columns, "n_words": words.counts[row_indices], **columns}


def _build_bit_filter(
    item_fingerprints: DataFrame, num_fingerprints: int
) -> np.ndarray:
    num_slots = (
        1 + min(num_fingerprints * _FILTER_BITS_PER_FINGERPRINT, _MAX_FILTER_BITS) // 64
    )
    occupied_slots = (
        item_fingerprints.groupBy(
            F.expr(f"pmod(shiftright(fingerprint, 6), {num_slots}) AS slot")
        )
        .agg(F.expr("bit_or(shiftleft(1L, int(fingerprint & 63))) AS bits"))
        .toArrow()
    )
    bits = np.zeros(num_slots, np.int64)
    bits[to_numpy(occupied_slots["slot"])] = to_numpy(occupied_slots["bits"])
    return bits


def _common_prefix_length_sql(column: str) -> str:
    matches_sql = f"zip_with({column}, item_{column}, (own, other) -> own <=> other)"
    return f"int(array_position(array_append({matches_sql}, false), false)) - 1"


# Merge overlapping or adjacent spans. With starts and stops sorted independently, their union has
# a gap exactly where starts[i] > stops[i - 1].
_MERGED_SPANS_SQL = """
    zip_with(
        filter(starts, (start, rank) -> (start <= get(stops, rank - 1)) IS NOT TRUE),
        filter(stops, (stop, rank) -> (get(starts, rank + 1) <= stop) IS NOT TRUE),
        (start, stop) -> struct(start, stop))
"""


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Find where ``window`` consecutive words of a ``benchmark`` item occur in each document.

    A shorter item is treated as a single window. Words are runs of ASCII alphanumerics and
    non-ASCII characters, with A-Z lowercased. Each input row yields ``doc_id``, ``doc_key``,
    ``n_words``, the matched ``spans``, the matched word count ``n_hit``, and the distinct ids of
    the matched ``items`` as sorted strings.

    Null or empty texts have no words and produce no matches, nor does an empty benchmark. An item
    with a null ``item_id`` still matches but is omitted from ``items``. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    item_fingerprints = store(
        map_batches(
            benchmark.selectExpr("string(item_id) AS item_id", "string(text) AS text"),
            partial(_fingerprint_benchmark_items, window),
            f"item_id string, {_FINGERPRINT_SCHEMA}",
        )
    )
    counts_by_width = dict(item_fingerprints.groupBy("width").count().collect())
    bit_filter = item_fingerprints.sparkSession.sparkContext.broadcast(
        _build_bit_filter(item_fingerprints, sum(counts_by_width.values()))
    )
    doc_fingerprints = store(
        map_batches(
            select_keyed_texts(documents),
            partial(_fingerprint_documents, sorted(counts_by_width), bit_filter),
            f"doc_id long, doc_key long, n_words long, {_FINGERPRINT_SCHEMA}",
        )
    )

    item_contexts = item_fingerprints.selectExpr(
        "width",
        "fingerprint",
        "item_id",
        "before AS item_before",
        "onward AS item_onward",
    )
    matches = (
        lookup_join(
            doc_fingerprints.where("width IS NOT NULL"),
            item_contexts,
            ["width", "fingerprint"],
            "inner",
        )
        .withColumn("start", F.expr(f"place - ({_common_prefix_length_sql('before')})"))
        .withColumn("stop", F.expr(f"place + {_common_prefix_length_sql('onward')}"))
        .where("stop - start >= width")
        .groupBy("doc_id", "doc_key")
        .agg(
            F.collect_set(F.struct("start", "stop")).alias("matches"),
            F.sort_array(F.collect_set("item_id")).alias("items"),
        )
        .withColumns(
            {
                f"{bound}s": F.sort_array(f"matches.{bound}")
                for bound in ("start", "stop")
            }
        )
        .selectExpr("doc_id", "doc_key", f"{_MERGED_SPANS_SQL} AS spans", "items")
    )
    all_documents = doc_fingerprints.where("width IS NULL").select(
        "doc_id", "doc_key", "n_words"
    )
    return join_on_document_key(all_documents, matches).selectExpr(
        "doc_id",
        "doc_key",
        "n_words",
        "coalesce(spans, array()) AS spans",
        "coalesce(aggregate(spans, 0L, (sum, span) -> sum + span.stop - span.start), 0) AS n_hit",
        "coalesce(items, array()) AS items",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows where ``find_contamination`` finds a match, leaving all columns unchanged."""
    contaminated_df = find_contamination(documents, benchmark, window).where(
        "n_hit > 0"
    )
    return exclude_documents(
        documents, store(contaminated_df.select("doc_id", "doc_key"))
    )
