"""Test word- and byte-level deduplication against brute-force sliding-window references."""

import random
from collections import Counter
from hashlib import sha256
from itertools import compress, groupby

import pytest

from ledgerflow.llm import queries
from ledgerflow.llm.debruijn import find_repeated_spans, remove_repeated_words
from ledgerflow.llm.suffixes.dedup import remove_repeated_bytes
from tests.llm.corpora import (
    generate_edge_case_documents,
    documents,
    sort_rows,
    read_rows,
)


def reference_word_dedup(rows, window):
    """Return each row's ID, word count, and the words not covered by a previously seen n-gram."""
    seen, results = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is not None, row[0])):
        words = (row[1] or "").encode().split()
        keep_mask = [True] * len(words)
        for start in range(len(words) - window + 1):
            if (ngram := b" ".join(words[start : start + window])) in seen:
                keep_mask[start : start + window] = [False] * window
            seen.add(ngram)
        results[row] = (row[0], len(words), list(compress(words, keep_mask)))
    return [results[row] for row in rows]


def reference_byte_dedup(rows, length):
    """Yield each row's ID, byte count, removed span count, and bytes outside repeated substrings."""
    texts = {row: (row[1] or "").encode() for row in rows}
    counts = Counter(
        text[start : start + length]
        for text in texts.values()
        for start in range(len(text) - length + 1)
    )
    for row in rows:
        text = texts[row]
        keep_mask = bytearray(b"\1" * len(text))
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                keep_mask[start : start + length] = bytes(length)
        n_removed_spans = sum(not is_retained for is_retained, _ in groupby(keep_mask))
        yield row[0], len(text), n_removed_spans, bytes(compress(text, keep_mask))


@pytest.mark.parametrize(("session", "window"), [("spark", 20), ("large_spark", 3)])
def test_removes_repeated_ngrams_after_first_occurrence(request, session, window):
    rows = generate_edge_case_documents()
    results = remove_repeated_words(
        documents(request.getfixturevalue(session), rows), window
    ).collect()
    actual = ((row.doc_id, row.n_words, row.text.encode().split()) for row in results)
    assert sort_rows(actual) == sort_rows(reference_word_dedup(rows, window))
    assert all(
        row.n_words - row.n_removed == len(row.text.encode().split()) for row in results
    )


def test_nonbranching_path_yields_single_span_with_source(spark):
    rows = [(1, "x a b c d e f g"), (2, "y z a b c d e f g"), (3, "e f g q")]
    spans = (
        find_repeated_spans(documents(spark, rows), window=3).drop("doc_key").collect()
    )
    assert sort_rows(spans) == [(2, 2, 8, 1, 1), (2, 6, 9, 1, 5), (3, 0, 3, 1, 5)]


def test_repeated_words_report_matches_reference(spark, sample_dir):
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(retained_words),
            sha256(b" ".join(retained_words)).hexdigest(),
        )
        for doc_id, n_words, retained_words in reference_word_dedup(
            read_rows(sample_dir, "documents", "doc_id", "text"), 20
        )
    ]
    assert sort_rows(queries.repeated_words(spark, sample_dir).collect()) == sort_rows(
        expected
    )


# A small shard size splits up high-frequency anchors, so repeats must be merged across shards.
@pytest.mark.parametrize(
    ("session", "length", "shard_bytes"),
    [("spark", 400, 2**20), ("large_spark", 37, 2**13)],
)
def test_removes_repeated_byte_substrings(request, session, length, shard_bytes):
    rows = generate_edge_case_documents()
    df = documents(request.getfixturevalue(session), rows)
    results = remove_repeated_bytes(df, length, shard_bytes).collect()
    actual = ((row.doc_id, row.n_bytes, len(row.removed), row.kept) for row in results)
    assert sort_rows(actual) == sort_rows(reference_byte_dedup(rows, length))


def test_repeated_bytes_report_matches_reference(spark, sample_root):
    data_dir = str(sample_root / "sf0.001")
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            n_spans,
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, n_spans, retained_bytes in reference_byte_dedup(
            read_rows(data_dir, "documents", "doc_id", "text"), 400
        )
    ]
    assert sort_rows(queries.repeated_bytes(spark, data_dir).collect()) == sort_rows(
        expected
    )


def test_removes_only_repeats_meeting_min_length_from_long_text(spark):
    text = random.Random(0).randbytes(300_000).hex()
    shared_spans = [
        (2**17 - 399, 400),
        (2**18 - 1, 400),
        (3 * 2**17 - 200, 399),
        (len(text) - 400, 400),
    ]
    rows = [
        (0, text),
        *((start, f"<{text[start : start + size]}>") for start, size in shared_spans),
    ]
    actual = remove_repeated_bytes(documents(spark, rows)).where("doc_id = 0").first()
    assert actual.removed == [
        (start, start + size) for start, size in shared_spans if size == 400
    ]
