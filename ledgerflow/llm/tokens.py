"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import json
import os
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ledgerflow.llm.arrays import split_segments, lengths_to_offsets, concat_ranges
from ledgerflow.llm.batches import Columns, map_batches, to_utf8_bytes
from ledgerflow.llm.corpus import select_keyed_texts
from ledgerflow.llm.words import Words

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_CACHE_SLOTS = 2**22
_CACHED_IDS = 2**23
_WORDS_PER_CALL = 64
_WHITESPACE_TEST_TEXT = "It's  one\ttwo,\nthree \r\n(4.5)\v'six'\fÉté  ΟΔΟΣ 中文 ! ? "


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word if the tokenizer ignores whitespace.

    The cache is fixed-size and direct-mapped by 64-bit word hash. A new word evicts the entry in
    its slot.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._hashes = np.zeros(_CACHE_SLOTS, np.uint64)
        self._places = np.zeros((_CACHE_SLOTS, 2), np.int32)
        self._ids = np.empty(_CACHED_IDS, np.uint32)
        self._used = 0
        added_tokens = [
            token["content"] for token in json.loads(definition).get("added_tokens", ())
        ]
        test_text = " ".join([_WHITESPACE_TEST_TEXT, *added_tokens]).encode()
        self.works_by_word = np.array_equal(
            self._encode_whole([test_text])[0], self._encode_words(test_text.split())[0]
        )

    def _encode_whole(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        return ids, np.array([len(encoding) for encoding in encodings], np.int64)

    def _encode_words(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [], []
        for chunk in batched(
            (word.decode(errors="replace") for word in words), _WORDS_PER_CALL
        ):
            encoding = self._tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            counts += np.bincount(
                np.array(encoding.word_ids, int), minlength=len(chunk)
            ).tolist()
        return np.array(ids, np.uint32), np.array(counts, np.int64)

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, without special tokens, and the count per text."""
        if not self.works_by_word:
            return self._encode_whole(texts)
        if self._used > 0.9 * _CACHED_IDS:
            self._hashes[:], self._used = 0, 0
        words = Words(texts)
        hashes = words.hashes()
        slots = (hashes & np.uint64(_CACHE_SLOTS - 1)).view(np.int64)
        spans = self._places.take(slots, axis=0)

        misses = np.flatnonzero(self._hashes[slots] != hashes)
        _, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]
        ids, counts = self._encode_words(words.take(unique_misses))
        offsets = self._used + lengths_to_offsets(counts)
        if offsets[-1] > len(self._ids):
            self._ids = np.resize(self._ids, offsets[-1])
        self._ids[self._used : offsets[-1]], self._used = ids, offsets[-1]
        spans[misses] = np.column_stack([offsets[:-1], counts])[inverse]
        to_cache = unique_misses[np.unique(slots[unique_misses], return_index=True)[1]]
        self._hashes[slots[to_cache]], self._places[slots[to_cache]] = (
            hashes[to_cache],
            spans[to_cache],
        )

        tokens_per_text = np.diff(lengths_to_offsets(spans[:, 1])[words.offsets])
        return self._ids[concat_ranges(spans[:, 0], spans[:, 1])], tokens_per_text


@dataclass
class _BroadcastTokenizer:
    """Broadcast tokenizer definition that lazily creates one encoder per worker.

    The encoder's cache is reused across consecutive tasks and freed with the broadcast as soon as
    the worker runs a different operator.
    """

    definition: str

    @cached_property
    def encoder(self) -> CachingEncoder:
        return CachingEncoder(self.definition)


def _tokenize_batch(
    tokenizer: Broadcast, max_length: int, end_id: int, batch: pa.RecordBatch
) -> Columns:
    ids, counts = tokenizer.value.encoder.encode(to_utf8_bytes(batch["text"]))
    ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
    doc_indices, starts, lengths = split_segments(counts + 1, max_length)
    buffers = [
        None,
        pa.py_buffer((4 * lengths_to_offsets(lengths)).astype(np.int32)),
        pa.py_buffer(ids),
    ]
    return {
        "doc_id": batch["doc_id"].take(doc_indices),
        "piece": starts // max_length,
        "start": starts,
        "length": lengths,
        "ids": pa.Array.from_buffers(pa.binary(), len(starts), buffers),
    }


def tokenize_into_chunks(
    documents: DataFrame,
    max_length: int,
    tokenizer_file: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into chunks of up to ``max_length`` ids.

    Each output row has ``doc_id``, the chunk index ``piece``, its ``start`` token offset in the
    document, its ``length``, and the ``ids`` as little-endian 32-bit integers. Null or empty text
    yields only ``end_id``. Input rows are not deduplicated, and other columns are ignored.

    ``tokenizer_file`` is a ``tokenizers`` library file and defaults to ``word_bpe_49k.json`` under
    ``TOKENIZER_DIR``. Its contents are broadcast, so executors do not need a local copy.
    """
    tokenizer_path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    tokenizer = _BroadcastTokenizer(tokenizer_path.read_text(encoding="utf-8"))
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)
    return map_batches(
        select_keyed_texts(documents).drop("doc_key"),
        partial(_tokenize_batch, broadcast_tokenizer, max_length, end_id),
        "doc_id long, piece int, start long, length long, ids binary",
    )
