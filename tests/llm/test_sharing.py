"""Test the shuffle of packed samples against a brute-force count of every hash."""

from collections import Counter
from functools import partial

import pyarrow as pa
import pytest

from ledgerflow.llm.corpus import select_keyed_texts
from ledgerflow.llm.debruijn import sample_anchors
from ledgerflow.llm.sharing import find_duplicate_samples
from tests.llm.corpora import generate_edge_case_documents, documents


# The larger expected sample count creates enough buckets to require three shuffle rounds.
@pytest.mark.parametrize("expected_samples", [0, 10**13])
def test_duplicate_samples_match_reference(spark, expected_samples):
    texts_df = select_keyed_texts(documents(spark, generate_edge_case_documents()))
    sampler = partial(sample_anchors, 20, 8)
    samples = sampler(pa.concat_batches(texts_df.distinct().toArrow().to_batches()))
    hash_counts = Counter(samples.hash.tolist())
    expected = {
        tuple(location)
        for hash_value, *location in zip(*samples)
        if hash_counts[hash_value] > 1
    }
    assert {
        row[:3]
        for row in find_duplicate_samples(texts_df, sampler, expected_samples).collect()
    } == expected
