"""Deduplicate repeated word sequences using a compacted de Bruijn graph.

Each k-word window is an edge from the node for its first k - 1 words to the node for its last
k - 1. A repeated passage is a path of repeated edges. Each nonbranching path is compacted, so that
it is represented by just its first edge and its length. The steps are:

1. keep the text spans whose windows could be duplicates, as walks through the graph;
2. count each edge and find its first occurrence (its source);
3. join edges on their common node to find the endpoints of the nonbranching paths;
4. locate each path by the occurrences of its first edge, and verify the words against the source.

A coordinate is ``walk id * 256 + offset``. Walk ids are assigned in corpus order, so a smaller
coordinate means an earlier position.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import (
    split_segments,
    hash_ngrams,
    merge_spans,
    find_segment_indices,
    concat_ranges,
    window_starts,
)
from ledgerflow.llm.batches import (
    Columns,
    flatten_lists,
    map_batches,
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
from ledgerflow.llm.words import Words
from ledgerflow.operators.lookup import lookup_join
from ledgerflow.sources.scratch import scratch_scope

_WALK_EDGES = 256
_BYTES_PER_WORD = 5


def sample_anchors(window: int, gram: int, batch: pa.RecordBatch) -> Samples:
    """Return the anchors of all windows in a batch of texts, with ``doc_key`` as the owner."""
    words = Words(to_utf8_bytes(batch["text"]))
    anchors = find_anchor_runs(
        hash_ngrams(words.hashes(), gram), words.offsets, window, gram
    )
    return anchors._replace(owner=to_numpy(batch["doc_key"])[anchors.owner])


def _split_walks(window: int, batch: pa.RecordBatch) -> Columns:
    words = Words(to_utf8_bytes(batch["text"]))
    row_indices, run_starts, run_lengths = flatten_shared_runs(batch["shared"])
    run_stops = np.minimum(
        run_starts + run_lengths, words.counts[row_indices] - window + 1
    )
    base = words.offsets[row_indices]
    is_nonempty = run_starts < run_stops
    starts, stops = merge_spans(
        (base + run_starts)[is_nonempty], (base + run_stops)[is_nonempty]
    )
    span_indices, offsets, edge_counts = split_segments(stops - starts, _WALK_EDGES)
    walk_starts = starts[span_indices] + offsets
    row_indices = find_segment_indices(words.offsets, walk_starts)
    byte_ranges = zip(
        words.starts[walk_starts], words.stops[walk_starts + edge_counts + window - 2]
    )
    return {
        "doc_id": batch["doc_id"].take(row_indices),
        "doc_key": batch["doc_key"].take(row_indices),
        "first": walk_starts - words.offsets[row_indices],
        "text": [
            b" ".join(words.data[start:stop].split()) for start, stop in byte_ranges
        ],
    }


def _find_candidate_walks(texts: DataFrame, window: int) -> DataFrame:
    """Return walks over the windows with a shared anchor, a superset of the repeated windows."""
    gram = max(1, 2 * window // 5)
    expected_samples = (
        2 * count_text_bytes(texts) // (_BYTES_PER_WORD * (window - gram + 2))
    )
    shared_anchors = find_duplicate_samples(
        texts, partial(sample_anchors, window, gram), expected_samples
    )
    walks = map_batches(
        with_shared_runs(texts, shared_anchors),
        partial(_split_walks, window),
        "doc_id long, doc_key long, first int, text binary",
    )
    sort_keys = ["doc_id", "doc_key", "first"]
    distinct_walks = (
        store(walks)
        .repartitionByRange(*sort_keys)
        .distinct()
        .sortWithinPartitions(*sort_keys)
    )
    return store(distinct_walks.withColumn("walk", F.monotonically_increasing_id()))


def _extract_edge_occurrences(window: int, batch: pa.RecordBatch) -> Columns:
    """Return each edge with its coordinate and a short hash of its predecessor (0 if none)."""
    words = Words(to_utf8_bytes(batch["text"]))
    edges = hash_ngrams(words.hashes(), window)[window_starts(words.offsets, window)]
    coordinates = concat_ranges(
        to_numpy(batch["walk"]) * _WALK_EDGES, words.counts - window + 1
    )
    prev_hashes = (np.roll(edges, 1).astype(np.int32) | 1) * (
        coordinates % _WALK_EDGES > 0
    )
    return {
        "edge": edges.view(np.int64),
        "before": prev_hashes,
        "coordinate": coordinates,
    }


def _find_repeated_edges(occurrences: DataFrame) -> DataFrame:
    return (
        occurrences.groupBy("edge")
        .agg(
            F.expr("count(*) AS count"),
            F.expr("min(coordinate) AS source"),
            F.expr("min(before) = max(before) AND min(before) != 0 AS has_one_way_in"),
        )
        .where("count > 1")
    )


def _compact_paths(edges: DataFrame) -> DataFrame:
    """Return the first ``edge``, ``source`` and length (``edges``) of each nonbranching path.

    Two edges share a path if the second always follows the first and their counts are equal. Their
    sources are then adjacent, so a node is identified by its start coordinate, and a path ends at
    the next unmatched endpoint after its start.
    """
    incoming = edges.selectExpr("source + 1 AS node", "count", "source AS last")
    outgoing = edges.selectExpr(
        "if(has_one_way_in, source, -1 - source) AS node", "count", "source", "edge"
    )
    endpoints = (
        incoming.join(outgoing, ["node", "count"], "full")
        .where("last IS NULL OR source IS NULL")
        .selectExpr("edge", "coalesce(source, last) AS source")
    )
    window_spec = Window.partitionBy(F.expr(f"source DIV {_WALK_EDGES}")).orderBy(
        "source", F.isnull("edge")
    )
    path_length = F.lead("source").over(window_spec) - F.col("source") + 1
    return endpoints.withColumn("edges", path_length.cast("int")).where(
        "edge IS NOT NULL"
    )


def _verify_repeats(
    occurrences: DataFrame, paths: DataFrame, walks: DataFrame, window: int
) -> DataFrame:
    """Return the later occurrences of each path that match its source word for word."""
    candidate_sql = (
        f"named_struct('at', int(coordinate % {_WALK_EDGES}),"
        f" 'source_at', int(source % {_WALK_EDGES}), 'words', edges + {window - 1})"
    )
    candidates = store(
        lookup_join(occurrences.drop("before"), paths, ["edge"], "inner")
        .where("coordinate != source")
        .groupBy(
            F.expr(f"coordinate DIV {_WALK_EDGES} AS walk"),
            F.expr(f"source DIV {_WALK_EDGES} AS source_walk"),
        )
        .agg(F.expr(f"collect_list({candidate_sql}) AS claims"))
    )
    source_walks = walks.toDF(*(f"source_{name}" for name in walks.columns))
    return (
        lookup_join(candidates, source_walks, ["source_walk"], "inner")
        .join(walks, "walk")
        .withColumn("own", F.split(F.col("text").cast("string"), " "))
        .withColumn("other", F.split(F.col("source_text").cast("string"), " "))
        .selectExpr("*", "inline(claims)")
        .where("slice(own, at + 1, words) = slice(other, source_at + 1, words)")
        .selectExpr(
            "doc_id",
            "doc_key",
            "first + at AS start",
            "first + at + words AS stop",
            "source_doc_id",
            "source_first + source_at AS source_start",
        )
    )


def find_repeated_spans(documents: DataFrame, window: int = 20) -> DataFrame:
    """Find spans of at least ``window`` words that repeat earlier text, and their first occurrence.

    Each row has ``doc_id``, ``doc_key``, the word range [``start``, ``stop``), ``source_doc_id``
    and ``source_start``. Spans may overlap; together they cover exactly the repeated windows.
    """
    if window < 2:
        raise ValueError("a window needs at least two words")
    with scratch_scope(documents.sparkSession):
        walks = _find_candidate_walks(select_keyed_texts(documents), window)
        occurrences = map_batches(
            walks.select("walk", "text"),
            partial(_extract_edge_occurrences, window),
            "edge long, before int, coordinate long",
        )
        paths = store(_compact_paths(store(_find_repeated_edges(occurrences))))
        return store_result(_verify_repeats(occurrences, paths, walks, window))


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    texts = to_utf8_bytes(batch["text"])
    words = Words(texts)
    spans, offsets = flatten_lists(batch["spans"])
    starts = to_numpy(spans.field("start"))
    stops = to_numpy(spans.field("stop"))
    n_removed = np.zeros(len(texts), np.int64)
    for row in np.flatnonzero(np.diff(offsets)):
        row_slice = slice(*offsets[row : row + 2])
        span_starts, span_stops = (
            words.offsets[row] + bounds
            for bounds in merge_spans(starts[row_slice], stops[row_slice])
        )
        n_removed[row] = (span_stops - span_starts).sum()
        text_start = words.text_starts[row]
        text_stop = words.text_starts[row] + len(texts[row])
        is_trailing = span_stops == words.offsets[row + 1]
        resume_offsets = np.where(
            is_trailing, text_stop, words.starts[span_stops - is_trailing]
        )
        retained_ranges = zip(
            [text_start, *resume_offsets], [*words.starts[span_starts], text_stop]
        )
        texts[row] = b"".join(words.data[start:stop] for start, stop in retained_ranges)
    return {
        "doc_id": batch["doc_id"],
        "text": texts,
        "n_words": words.counts,
        "n_removed": n_removed,
    }


def remove_repeated_words(documents: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word in a sequence of ``window`` words that also starts earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalization. Earlier means a smaller
    ``doc_id`` or a smaller offset in the same document. All windows are evaluated on the original
    input. Each input row yields ``doc_id``, the remaining ``text`` with its original spacing,
    ``n_words`` and ``n_removed``.

    Null text is treated as empty, and null ids sort first. Different texts with the same id are
    ordered by hash, and duplicate rows count as one document. Other columns are ignored.
    """
    spans = (
        find_repeated_spans(documents, window)
        .groupBy("doc_id", "doc_key")
        .agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    )
    cleaned_df = map_batches(
        join_on_document_key(select_keyed_texts(documents), spans),
        _remove_spans,
        "doc_id long, text binary, n_words long, n_removed long",
    )
    return cleaned_df.withColumn("text", F.col("text").cast("string"))
