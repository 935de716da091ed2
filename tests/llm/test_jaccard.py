"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from ledgerflow.llm import queries
from ledgerflow.llm.jaccard.components import connected_components
from ledgerflow.llm.jaccard.join import drop_near_duplicates, find_near_duplicates
from ledgerflow.operators.frames import create_literal_df
from tests.llm.corpora import (
    generate_edge_case_documents,
    documents,
    sort_rows,
    prose,
    read_rows,
)


def reference_jaccard_clusters(rows, shingle_words, threshold_pct):
    """Return each row's ID, shingle count, minimum ID in its connected component, and degree."""
    shingles = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_words + 1, 1) if words else 0)
        shingles.append(
            {tuple(words[start : start + shingle_words]) for start in starts}
        )
    clusters = [{idx} for idx in range(len(rows))]
    degrees = [0] * len(rows)
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingles[i] & shingles[j])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[i]) + len(shingles[j]) - overlap
        ):
            degrees[i] += 1
            degrees[j] += 1
            for idx in (merged := clusters[i] | clusters[j]):
                clusters[idx] = merged
    ids = [
        [rows[idx][0] for idx in cluster if rows[idx][0] is not None]
        for cluster in clusters
    ]
    return [
        (doc_id, len(shingles[idx]), min(ids[idx], default=None), degrees[idx])
        for idx, (doc_id, _) in enumerate(rows)
    ]


def generate_overlapping_documents():
    """Generate overlapping excerpts of one text whose similarity edges chain across many regions."""
    rng = random.Random(1)
    words = prose(rng, 400, "cc").split()
    starts = [rng.randrange(330) for _ in range(120)]
    return [
        (1000 + n, " ".join(words[start : start + 70]))
        for n, start in enumerate(starts)
    ]


@pytest.mark.parametrize(
    ("session", "count_links"), [("large_spark", False), ("spark", True)]
)
def test_components_and_degrees_match_reference(request, session, count_links):
    rows = generate_edge_case_documents() + generate_overlapping_documents()
    df = documents(request.getfixturevalue(session), rows)
    actual_df = find_near_duplicates(df, 4, 0.85, count_links, slice_sets=8).drop(
        "doc_key", "is_first"
    )
    expected = [
        row[: len(actual_df.columns)] for row in reference_jaccard_clusters(rows, 4, 85)
    ]
    assert sort_rows(actual_df.collect()) == sort_rows(expected)


def test_dedup_uses_inclusive_threshold_and_keeps_one_row_per_cluster(spark):
    rows = [
        (3, "a b c d e"),
        (2, "A b c d"),
        (4, "p q r s t"),
        (5, "p q r"),
        (None, "p q r"),
    ]
    rows += [(7, "u v"), (7, "u v"), (8, None), (9, None)]
    df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(df, shingle_words=1, similarity=0.8)
    assert deduplicated_df.columns == df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [2, 4, 5, 7, 8, 9]


def test_connected_components_maps_long_chain_to_minimum_node(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges_df = create_literal_df(
        spark, [*zip(chain, chain[1:]), (51, 50), (60, 60)], "a long, b long"
    )
    assert dict(connected_components(edges_df).collect()) == dict.fromkeys(
        range(1, 40), 0
    ) | {51: 50}


def test_near_duplicate_groups_report_matches_reference(spark, sample_root):
    data_dir = str(sample_root / "sf0.001")
    expected = reference_jaccard_clusters(
        read_rows(data_dir, "documents", "doc_id", "text"), 4, 85
    )
    actual = queries.near_duplicate_groups(spark, data_dir).collect()
    assert sort_rows(actual) == sort_rows(row[:3] for row in expected)
