"""Test that tokenization and sequence packing round-trip to the tokenizer's exact token IDs."""

import os
import random
from collections import defaultdict
from itertools import batched
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from ledgerflow.llm import packing, queries, tokens
from ledgerflow.llm.packing import assemble_sequences, pack_pieces
from ledgerflow.operators.frames import create_literal_df
from tests.llm.corpora import (
    generate_edge_case_documents,
    documents,
    sort_rows,
    read_rows,
)


def read_tokenizer_definition(name=tokens.DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def reference_token_chunks(rows, max_length):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for index, chunk in enumerate(batched(ids, max_length)):
            yield doc_id, index, index * max_length, len(chunk), np.array(
                chunk, "<u4"
            ).tobytes()


def count_contiguous_sequences(chunks, capacity):
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: (chunk.offset, chunk.length or 0)):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length or 0
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_word_cache_preserves_token_ids_on_overflow(monkeypatch, name, by_word):
    monkeypatch.setattr(tokens, "_CACHE_SLOTS", 16)
    monkeypatch.setattr(tokens, "_CACHED_IDS", 500)
    encoder = tokens.CachingEncoder(read_tokenizer_definition(name))
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    assert encoder.works_by_word == by_word
    fragments = (
        *" \n\t\v\xa0\x1c\u0301\u2003Σİé😀\0",
        "'s",
        "It",
        "12",
        "<|endoftext|>",
        "word",
        "!",
    )
    rng = random.Random(0)
    for _ in range(200):
        texts = ["".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(3)]
        ids, counts = encoder.encode([text.encode() for text in texts])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, np.cumsum(counts)[:-1])
        ] == expected


def test_chunks_round_trip_through_packed_sequences(spark):
    rows = generate_edge_case_documents()
    packed_df = pack_pieces(
        tokens.tokenize_into_chunks(documents(spark, rows), 256), 256
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    chunks = packed_df.collect()
    actual = [
        (
            *chunk[:4],
            sequences[chunk.sequence_id][4 * chunk.offset :][: 4 * chunk.length],
        )
        for chunk in chunks
    ]
    assert sort_rows(actual) == sort_rows(reference_token_chunks(rows, 256))
    assert count_contiguous_sequences(chunks, 256) == len(sequences)


def test_hierarchical_packing_merges_underfull_bins_across_groups(spark):
    rng = random.Random(0)
    lengths = [rng.randint(1, 60) for _ in range(1200)]
    rows = [(length, "extra", "extra") for length in [*lengths, None]]
    df = create_literal_df(spark, rows, "length long, item string, offset string")
    chunks = pack_pieces(df, capacity=1000, group_size=40).collect()
    assert sort_rows(chunk[:2] for chunk in chunks) == sort_rows(
        row[:2] for row in rows
    )
    assert count_contiguous_sequences(chunks, 1000) <= 1.1 * sum(lengths) / 1000


def test_promotes_all_underfull_bins_in_bounded_groups(spark, monkeypatch):
    group_sizes_by_level = []
    original_map_groups = packing.map_groups

    def spy_map_groups(items_df, *args):
        group_sizes_by_level.append(
            [size for _, size in items_df.groupBy("group").count().collect()]
        )
        return original_map_groups(items_df, *args)

    monkeypatch.setattr(packing, "map_groups", spy_map_groups)
    df = create_literal_df(spark, [(900,)] * 200 + [(200,)] * 5, "length long")
    chunks = pack_pieces(df, capacity=1000, group_size=40).collect()
    assert len(chunks) == 205 and count_contiguous_sequences(chunks, 1000) == 201
    assert (
        sum(group_sizes_by_level[1]) > 200
        and max(map(max, group_sizes_by_level)) < 2 * 40
    )


def test_raises_when_chunk_exceeds_capacity(spark):
    with pytest.raises(PythonException, match="does not fit"):
        pack_pieces(create_literal_df(spark, [(11,)], "length long"), 10).collect()


def test_packed_pieces_report_matches_reference(spark, sample_root):
    data_dir = str(sample_root / "sf0.001")
    chunks = queries.packed_pieces(spark, data_dir).collect()
    expected = reference_token_chunks(
        read_rows(data_dir, "documents", "doc_id", "text"), 2048
    )
    assert sort_rows(chunk[:5] for chunk in chunks) == sort_rows(
        (*row[:4], crc32(row[4])) for row in expected
    )
    assert (
        count_contiguous_sequences(chunks, 2048)
        <= 2 + sum(chunk.length for chunk in chunks) / 2048
    )
