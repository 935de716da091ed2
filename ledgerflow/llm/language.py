"""Language identification using averaged hashed-subword embeddings and a linear softmax classifier.

Executors convert a bounded sample of labelled documents into bags of subwords. The model is trained
on these with stochastic gradient descent (SGD), then scores each full text without a shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import product, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import bounded_slices, lengths_to_offsets
from ledgerflow.llm.batches import (
    Columns,
    flatten_lists,
    map_batches,
    to_numpy,
    to_strings,
    with_computed_columns,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_BUCKET_BITS = 17
_LONGEST_SUBWORD = 4
_DIMENSIONS = 16
_CHUNK_CHARACTERS = 2**17
_MULTIPLIER = np.uint32(0x9E3779B1)
# Short excerpts of each sampled document ensure that training and calibration cover short texts.
_EXCERPT_WORDS = (1, 3, 12)
_CALIBRATE_EVERY = 5
_FOREIGN_EVERY = 7
_LABEL_NOISE = 1e-4
_MIN_STEPS = 10_000
_WORD = re.compile(r"[^\W\d_]+")


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to 0."""
    table = np.zeros(0x110000, np.uint32)
    for letter in filter(str.isalpha, map(chr, range(0x40000))):
        table[ord(letter)] = ord(letter.lower()[0])
    return table


def hash_subwords(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return hash buckets for character 1- to 4-grams (one row per length) and each text's offset.

    A subword may start or end with a word boundary, but never crosses one. Positions where no
    valid subword starts get bucket 0.
    """
    joined = "".join(f" {text} " for text in texts) + " " * _LONGEST_SUBWORD
    code_points = _build_lowercase_table()[
        np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    ]
    size = len(code_points) - _LONGEST_SUBWORD
    is_letter = code_points != 0
    buckets = np.empty((_LONGEST_SUBWORD, size), np.intp)
    hashes = np.ones(size, np.uint32)
    for i in range(_LONGEST_SUBWORD):
        hashes = (hashes ^ (hashes >> 15) ^ code_points[i : i + size]) * _MULTIPLIER
        if i == 0:
            valid = is_letter[:size]
        elif i == 1:
            valid = valid | is_letter[1 : 1 + size]
        else:
            valid = valid & is_letter[i - 1 : i - 1 + size]
        buckets[i] = np.maximum(hashes >> (32 - _BUCKET_BITS), 1) * valid
    return buckets, lengths_to_offsets([len(text) + 2 for text in texts])


def _split_into_chunks(text: str) -> Iterator[str]:
    """Split the text into chunks of bounded length, breaking at a space where possible."""
    start = 0
    while len(text) - start > _CHUNK_CHARACTERS:
        limit = start + _CHUNK_CHARACTERS
        stop = text.rfind(" ", start, limit) + 1 or limit
        yield text[start:stop]
        start = stop
    yield text[start:]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


class Calibration(NamedTuple):
    """Length-dependent temperature scaling: logits get half weight at ``half_length`` subwords."""

    sharpness: float
    half_length: float

    def probabilities(
        self, logits: np.ndarray, subword_counts: np.ndarray
    ) -> np.ndarray:
        """Return the calibrated softmax probabilities for each row of logits."""
        length_weights = subword_counts / (subword_counts + self.half_length)
        return _softmax(logits * (self.sharpness * length_weights)[:, None])


@dataclass(frozen=True)
class LanguageModel:
    """Subword embeddings and a linear layer whose last output is the unknown-language class."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    calibration: Calibration

    def _embedding_sums(self, texts: Sequence[str]) -> np.ndarray:
        """Return one row per text: its summed subword embeddings, then its subword count."""
        buckets, offsets = hash_subwords(texts)
        columns = [
            dimension.take(buckets).sum(axis=0) for dimension in self.embeddings.T
        ]
        columns.append(np.count_nonzero(buckets, axis=0))
        return np.transpose(
            [np.add.reduceat(col, offsets[:-1], dtype=float) for col in columns]
        )

    def predict(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely known language of each text and its calibrated probability."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        text_indices, chunks = zip(
            *(
                (i, chunk)
                for i, text in enumerate(texts)
                for chunk in _split_into_chunks(text)
            )
        )
        sums = np.zeros((len(texts), self.embeddings.shape[1] + 1))
        for batch_slice in bounded_slices(list(map(len, chunks)), _CHUNK_CHARACTERS):
            np.add.at(
                sums,
                list(text_indices[batch_slice]),
                self._embedding_sums(chunks[batch_slice]),
            )
        subword_counts = sums[:, -1]
        logits = (sums[:, :-1] / np.maximum(subword_counts, 1)[:, None]) @ self.weights
        probs = self.calibration.probabilities(logits, subword_counts)[:, :-1]
        predictions = np.array(self.languages)[probs.argmax(axis=1)]
        return np.where(subword_counts, predictions, UNDETERMINED), np.where(
            subword_counts, probs.max(axis=1), 0.0
        )


class _Example(NamedTuple):
    label: int
    buckets: np.ndarray
    shares: np.ndarray
    subwords: int


def _count_subwords(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct subword buckets in a text and their counts."""
    chunk_counts = [
        np.unique_counts(hash_subwords([chunk])[0])
        for chunk in _split_into_chunks(text)
    ]
    all_buckets, counts = map(np.concatenate, zip(*chunk_counts))
    buckets, inverse_indices = np.unique_inverse(all_buckets[all_buckets > 0])
    return buckets.astype(np.int32), np.bincount(
        inverse_indices, counts[all_buckets > 0]
    ).astype(np.int32)


def _build_subword_bags(batch: pa.RecordBatch) -> Columns:
    """Build bags of subwords for each full text and a few random excerpts from it."""
    rows = []
    for seed, text in zip(batch["draw"].to_pylist(), to_strings(batch["text"])):
        words = _WORD.findall(text)
        starts = np.random.default_rng(seed).integers(
            max(len(words), 1), size=len(_EXCERPT_WORDS)
        )
        excerpts = [
            " ".join(words[start : start + size])
            for start, size in zip(starts, _EXCERPT_WORDS)
        ]
        rows.append(
            [bag for bag in map(_count_subwords, [text, *excerpts]) if len(bag[0])]
        )
    return {"draw": batch["draw"], "lang": batch["lang"], "bags": rows}


def _sample_by_language(labelled_df: DataFrame, max_documents: int) -> pa.Table:
    """Return subword bags for a hash-based sample of distinct texts, roughly balanced by language."""
    valid_df = labelled_df.selectExpr(
        "string(lang) AS lang", "string(text) AS text"
    ).where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    hashed_df = valid_df.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("text"), 11)
    )
    lang_counts = (
        hashed_df.groupBy("lang")
        .agg(F.count_distinct("draw"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    hash_thresholds = F.map_from_arrays(
        F.lit([lang for lang, _ in lang_counts]).cast("array<string>"),
        F.lit(
            [2**53 * max_documents / len(lang_counts) / n for _, n in lang_counts]
        ).cast("array<double>"),
    )
    sampled_df = hashed_df.where(
        F.col("draw") < hash_thresholds[F.col("lang")]
    ).distinct()
    schema = "draw long, lang string, bags array<struct<buckets array<int>, counts array<int>>>"
    return (
        map_batches(sampled_df, _build_subword_bags, schema)
        .orderBy("draw", "lang")
        .limit(max_documents)
        .toArrow()
    )


def _split_examples(
    sample: pa.Table, languages: Sequence[str]
) -> tuple[list[_Example], list[_Example]]:
    """Split the sample into training and calibration sets that share no documents."""
    rng = np.random.default_rng(0)
    train_examples, calibration_examples = [], []
    lang_counts = dict.fromkeys(languages, 0)
    for lang, bags in zip(sample["lang"].to_pylist(), sample["bags"]):
        lang_counts[lang] += 1
        examples = (
            train_examples
            if lang_counts[lang] % _CALIBRATE_EVERY
            else calibration_examples
        )
        all_buckets, offsets = flatten_lists(bags.values.field("buckets"))
        all_counts, _ = flatten_lists(bags.values.field("counts"))
        for start, stop in zip(offsets, offsets[1:]):
            buckets = to_numpy(all_buckets[start:stop])
            counts = to_numpy(all_counts[start:stop])
            frequencies = (counts / counts.sum()).astype(np.float32)
            examples.append(
                _Example(languages.index(lang), buckets, frequencies, counts.sum())
            )
            if len(examples) % _FOREIGN_EVERY == 0:
                # Simulate an unknown script, whose subwords would hash to arbitrary buckets.
                random_buckets = rng.integers(1, 2**_BUCKET_BITS, len(buckets))
                examples.append(
                    _Example(len(languages), random_buckets, frequencies, counts.sum())
                )
    return train_examples, calibration_examples


def _fit_sgd(
    examples: Sequence[_Example], num_classes: int, epochs: int, learning_rate: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit embeddings and weights using per-example SGD with linear learning rate decay."""
    rng = np.random.default_rng(0)
    embeddings = np.zeros((2**_BUCKET_BITS, _DIMENSIONS), np.float32)
    weights = rng.normal(size=(_DIMENSIONS, num_classes)).astype(np.float32)
    num_steps = max(_MIN_STEPS, epochs * len(examples)) if examples else 0
    for step, index in enumerate(rng.permutation(num_steps)):
        label, buckets, frequencies, _ = examples[index % len(examples)]
        subword_embeddings = embeddings[buckets]
        mean_embedding = frequencies @ subword_embeddings
        gradient = _softmax(mean_embedding @ weights)
        gradient[label] -= 1
        gradient *= learning_rate * (1 - step / num_steps)
        embeddings[buckets] = subword_embeddings - frequencies[:, None] * (
            weights @ gradient
        )
        weights -= mean_embedding[:, None] * gradient
    return embeddings, weights


def _calibrate(examples: Sequence[_Example], bucket_logits: np.ndarray) -> Calibration:
    """Grid-search for the calibration that maximizes the likelihood of the held-out examples."""
    if not examples:
        return Calibration(1.0, 1.0)
    logits = np.array(
        [example.shares @ bucket_logits[example.buckets] for example in examples],
        np.float64,
    )
    subword_counts = np.array([example.subwords for example in examples])
    label_indices = np.arange(len(examples)), [example.label for example in examples]

    def log_likelihood(calibration: Calibration) -> float:
        return np.log(
            calibration.probabilities(logits, subword_counts)[label_indices]
            + _LABEL_NOISE
        ).sum()

    grid = product(np.geomspace(0.25, 8, 21), 2.0 ** np.arange(9))
    return max(starmap(Calibration, grid), key=log_likelihood)


def train_language_model(
    labelled_df: DataFrame,
    max_documents: int = 2000,
    epochs: int = 3,
    learning_rate: float = 0.3,
) -> LanguageModel:
    """Train on ``text`` and ``lang`` from a sample of at most ``max_documents`` full documents.

    Rows with a null language or no letters are ignored, and the rest are deduplicated. If no rows
    remain, the model has no languages. The result is independent of row order and partitioning.
    """
    sample = _sample_by_language(labelled_df, max_documents)
    languages = tuple(sorted(set(sample["lang"].to_pylist())))
    train_examples, calibration_examples = _split_examples(sample, languages)
    embeddings, weights = _fit_sgd(
        train_examples, len(languages) + 1, epochs, learning_rate
    )
    # Only the subspace used by the linear layer matters, and it is smaller with few languages.
    basis, weights = np.linalg.qr(weights)
    embeddings = np.asfortranarray(embeddings @ basis)
    calibration = _calibrate(calibration_examples, embeddings @ weights)
    return LanguageModel(languages, embeddings, weights, calibration)


def identify_languages(
    documents_df: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Add ``lang_pred``, its calibrated ``score`` and a ``rejected`` flag to each row.

    Prediction uses the full ``text`` and no other column. A row is rejected if it scores below
    ``min_score``, e.g. for an unknown script or very short text. The result is ``und`` with score 0
    if the text is null or has no letters, or if the model has no languages. Ties are broken
    alphabetically. Other columns pass through; existing output columns are overwritten.
    """
    broadcast_model = documents_df.sparkSession.sparkContext.broadcast(model)

    def predict_batch(batch: pa.RecordBatch) -> Columns:
        languages, scores = broadcast_model.value.predict(to_strings(batch["text"]))
        return {"lang_pred": languages, "score": scores, "rejected": scores < min_score}

    schema = "lang_pred string, score double, rejected boolean"
    return with_computed_columns(documents_df, ["text"], predict_batch, schema)


def drop_unidentified(
    documents_df: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Drop the rows rejected by ``identify_languages``, leaving the columns unchanged."""
    nested_df = documents_df.select("text", F.struct("*").alias("row"))
    return (
        identify_languages(nested_df, model, min_score)
        .where("NOT rejected")
        .select("row.*")
    )
