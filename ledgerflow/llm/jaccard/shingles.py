"""Build shingle sets and filter them down to candidates for the similarity join.

Unrelated texts are at distance 1 from each other and from every pivot, so the triangle inequality
cannot prune them. These prefix filters remove them without introducing false negatives.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import mark_group_starts, hash_ngrams, concat_ranges
from ledgerflow.llm.batches import (
    Columns,
    map_batches,
    to_utf8_bytes,
    with_computed_columns,
)
from ledgerflow.llm.corpus import join_on_document_key
from ledgerflow.llm.sharing import Samples, find_duplicate_samples
from ledgerflow.llm.storage import store
from ledgerflow.llm.words import Words
from ledgerflow.operators.lookup import lookup_join

# Each set is identified by a 128-bit digest, stored as two 64-bit columns.
SET_KEY = ["owner", "check"]

# The prefixes of two similar sets must share at least 1 / _WITNESS_DIVISOR of the minimum overlap.
_WITNESS_DIVISOR = 8


@dataclass(frozen=True)
class ShingleConfig:
    """Shingle size and similarity threshold for comparing texts as sets of 64-bit hashes."""

    words: int
    similarity: Fraction

    def sets(self, batch: pa.RecordBatch) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes.

        A non-empty text with fewer words than the shingle size becomes a single shingle.
        """
        words = Words(to_utf8_bytes(batch["text"]), lower=True)
        hashes = words.hashes()
        ngrams = hash_ngrams(hashes, self.words)
        sets = []
        for start, stop in zip(words.offsets.tolist(), words.offsets[1:].tolist()):
            if stop - start >= self.words:
                shingles = np.sort(ngrams[start : stop - self.words + 1])
                sets.append(shingles[mark_group_starts(shingles)])
            else:
                sets.append(hash_ngrams(hashes[start:stop], max(stop - start, 1)))
        return sets

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap with a similar set, which is also that set's minimum size."""
        return -(-size * self.similarity.numerator // self.similarity.denominator)

    def least_overlap_sql(self, size_sql: str) -> str:
        """Return the SQL equivalent of ``least_overlap`` for the given size expression."""
        numerator, denominator = self.similarity.as_integer_ratio()
        return f"(({size_sql}) * {numerator}L + {denominator - 1}) DIV {denominator}"


def _digests(sets: list[np.ndarray]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, sets)), np.int64).reshape(
        -1, 2
    )


def profile_texts(texts: DataFrame, config: ShingleConfig) -> DataFrame:
    """Compute each row's ``n_shingles`` and the digest used to deduplicate identical sets."""

    def profile_batch(batch: pa.RecordBatch) -> Columns:
        sets = config.sets(batch)
        id_columns = {name: batch[name] for name in ("doc_id", "doc_key")}
        return id_columns | dict(
            zip(SET_KEY, _digests(sets).T), n_shingles=list(map(len, sets))
        )

    schema = "doc_id long, doc_key long, n_shingles long, owner long, check long"
    return map_batches(texts, profile_batch, schema)


def _filter_by_shared_hashes(
    texts: DataFrame, unique_sets: DataFrame, config: ShingleConfig
) -> DataFrame:
    """Keep the sets whose prefix of smallest hashes overlaps enough with other sets' prefixes.

    The prefix length is the number of shingles a similar set may lack, plus a number of required
    matches. This guarantees that the first common shingles of two similar sets are in both prefixes.
    """

    def sample_prefixes(batch: pa.RecordBatch) -> Samples:
        sets = config.sets(batch)
        sizes = np.array(list(map(len, sets)))
        min_overlap = config.least_overlap(sizes)
        lengths = sizes - min_overlap - (-min_overlap // _WITNESS_DIVISOR)
        hashes = np.concatenate(
            [shingles[:length] for shingles, length in zip(sets, lengths)]
        )
        positions = concat_ranges(np.zeros_like(lengths), lengths)
        return Samples(
            hashes, np.repeat(_digests(sets)[:, 0], lengths), positions, 0 * positions
        )

    total_shingles = (
        unique_sets.agg(F.sum(F.col("n_shingles") * F.col("copies"))).first()[0] or 0
    )
    sample_rate = 1 - config.similarity + config.similarity / _WITNESS_DIVISOR
    matches = find_duplicate_samples(
        texts.select("text"), sample_prefixes, int(total_shingles * sample_rate)
    )
    min_match_size_sql = config.least_overlap_sql("n_shingles")
    return unique_sets.join(matches.groupBy("owner").count(), "owner").where(
        f"count * {_WITNESS_DIVISOR} >= {config.least_overlap_sql(min_match_size_sql)}"
    )


def build_candidate_sets(
    texts: DataFrame, unique_sets: DataFrame, config: ShingleConfig
) -> DataFrame:
    """Return the sets that may have a match, each with a ``node`` id and its ``shingles``."""
    candidates = store(
        _filter_by_shared_hashes(texts, unique_sets, config).drop("count")
    )
    first_docs = join_on_document_key(
        texts, candidates.select("*", "first.doc_id", "first.doc_key"), "inner"
    )

    def compute_shingles(batch: pa.RecordBatch) -> Columns:
        return {
            "shingles": [shingles.view(np.int64) for shingles in config.sets(batch)]
        }

    sets = with_computed_columns(
        first_docs.distinct(), ["text"], compute_shingles, "shingles array<long>"
    )
    node_id = F.monotonically_increasing_id().alias("node")
    return store(sets.select(node_id, *candidates.columns, "shingles"))


def select_rare_shingles(sets: DataFrame, config: ShingleConfig) -> DataFrame:
    """Select a few ``shingle`` rows per ``node`` such that similar sets share at least one.

    Shingles are ordered by ascending frequency. One is kept if it could be the first that its set
    shares with a similar set, meaning enough shingles follow it to match at least the smallest set
    containing it. Boilerplate is therefore kept only for texts that contain little else.
    ``novelty`` is the fraction of a set's shingles that appear in no other set.
    """
    postings = sets.select("node", "n_shingles", F.explode("shingles").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        F.expr("count(*) AS holders"), F.expr("min(int(n_shingles)) AS smallest")
    )
    numerator, denominator = config.similarity.as_integer_ratio()
    min_match_size_sql = (
        f"greatest(each.smallest, {config.least_overlap_sql('n_shingles')})"
    )
    prefix_filter_sql = (
        f"(size(shared) - rank) * {numerator + denominator}L"
        f" >= (n_shingles + {min_match_size_sql}) * {numerator}L"
    )
    return store(
        lookup_join(
            postings, store(shingle_stats.where("holders > 1")), ["shingle"], "inner"
        )
        .groupBy("node", "n_shingles")
        .agg(F.collect_list(F.struct("holders", "shingle", "smallest")).alias("shared"))
        .selectExpr(
            "node",
            "float(1 - size(shared) / n_shingles) AS novelty",
            f"inline(filter(sort_array(shared), (each, rank) -> {prefix_filter_sql}))",
        )
        .select("node", "novelty", "shingle")
    )
