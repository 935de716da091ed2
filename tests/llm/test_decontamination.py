"""Tests for winnowing-based decontamination against a brute-force n-gram lookup."""

import random
import re
from collections import defaultdict
from hashlib import sha256

from ledgerflow.llm import queries
from ledgerflow.llm.decontamination import drop_contaminated, find_contamination
from ledgerflow.operators.frames import create_literal_df
from tests.llm.corpora import (
    generate_edge_case_documents,
    documents,
    sort_rows,
    prose,
    read_rows,
)

ITEMS_SCHEMA = "item_id long, text string"


def reference_contamination(rows, items):
    """Yield each document's ID, word count, matched word count and matching benchmark item IDs."""

    def tokenize(text):
        return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))

    ngram_index = defaultdict(set)
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for i in range(max(len(words) - 9, 1) if words else 0):
            ngram_index[words[i : i + 10]].add(item_id)
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for width in set(map(len, ngram_index)):
            for i in range(len(words) - width + 1):
                if ids := ngram_index.get(words[i : i + width]):
                    matched_positions.update(range(i, i + width))
                    matched_ids |= ids
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_ids - {None})
        )


def test_finds_all_shared_ngrams_and_ignores_shorter_overlaps(either_spark):
    rng = random.Random(2)
    items = [(n, prose(rng, n, "bb")) for n in (1, 2, 5, 9, 10, 11, 30, 100)]
    items += [
        (7, "Echo, " * 12),
        (8, None),
        (3, " ... "),
        (None, "ping pong ping"),
        items[4],
    ]
    words = items[6][1].split()
    rows = generate_edge_case_documents() + [
        (500 + n, f"x {text.title()}!") for n, text in items[:8]
    ]
    rows += [
        (
            700 + i,
            f"{prose(rng, i % 3)} {'-'.join(words[i : i + size])} {prose(rng, i % 2)}",
        )
        for i in range(20)
        for size in (9, 10, 11)
    ]
    rows += [(900, " ".join(words[:12] + ["gap"] + words[12:] + words[:10]))]

    result_df = find_contamination(
        documents(either_spark, rows),
        create_literal_df(either_spark, items, ITEMS_SCHEMA),
    )
    actual = result_df.select("doc_id", "n_words", "n_hit", "items").collect()
    assert sort_rows(actual) == sort_rows(reference_contamination(rows, items))


def test_drops_only_contaminated_rows(spark):
    df = documents(
        spark,
        [(1, "the Secret answer"), (1, "clean"), (None, "secret-answer"), (2, None)],
    )
    clean_df = drop_contaminated(
        df, create_literal_df(spark, [(1, "secret answer")], ITEMS_SCHEMA)
    )
    assert clean_df.columns == df.columns
    assert sort_rows(clean_df.select("doc_id", "text").collect()) == [
        (1, "clean"),
        (2, None),
    ]
    assert (
        drop_contaminated(df, create_literal_df(spark, [], ITEMS_SCHEMA)).count() == 4
    )


def test_contamination_report_matches_reference(spark, sample_dir):
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    items = read_rows(sample_dir, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            num_words,
            num_matched,
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            num_matched > 0,
        )
        for doc_id, num_words, num_matched, ids in reference_contamination(rows, items)
    ]
    assert any(row[-1] for row in expected)
    actual = queries.benchmark_contamination(spark, sample_dir).collect()
    assert sort_rows(actual) == sort_rows(expected)
