"""Tests for Arrow batch size limits and memory retention in Python workers."""

import gc

import pyarrow as pa

from ledgerflow.llm.batches import ARROW_BATCH_BYTES, ARROW_BATCH_BYTES_KEY, map_batches
from ledgerflow.llm.tokens import CachingEncoder, tokenize_into_chunks

TEXT_BYTES = 10_000


def get_batch_sizes(spark):
    texts = spark.range(3000, numPartitions=1).selectExpr(
        f"repeat('x', {TEXT_BYTES}) AS text"
    )
    sizes = map_batches(
        texts, lambda batch: {"rows": [len(batch)]}, "rows long", max_bytes=2**30
    )
    return [row.rows * TEXT_BYTES for row in sizes.collect()]


def test_batches_cover_all_rows_within_size_limit(spark):
    sizes = get_batch_sizes(spark.newSession())
    assert sum(sizes) == 3000 * TEXT_BYTES
    assert max(sizes) <= ARROW_BATCH_BYTES + TEXT_BYTES


def test_session_batch_size_limit_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_BYTES_KEY, 2 * ARROW_BATCH_BYTES)
    assert max(get_batch_sizes(session)) > 1.5 * ARROW_BATCH_BYTES


def test_worker_releases_encoder_before_running_other_tasks(spark):
    def count_encoders(batch: pa.RecordBatch):
        return {
            "encoders": [sum(type(obj) is CachingEncoder for obj in gc.get_objects())]
        }

    texts = spark.range(8, numPartitions=8).selectExpr(
        "id AS doc_id", "'some words' AS text"
    )
    assert len(tokenize_into_chunks(texts, 16).collect()) == 8
    counts = map_batches(texts, count_encoders, "encoders long").collect()
    assert {row.encoders for row in counts} == {0}
