"""Flag documents whose text statistics are outliers for their language and source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.corpus import document_key
from ledgerflow.llm.quality.covariance import (
    chi_square_quantile,
    estimate_robust_covariance,
    squared_mahalanobis_distance,
)
from ledgerflow.llm.quality.statistics import compute_text_statistics
from ledgerflow.llm.storage import store, store_result
from ledgerflow.operators.frames import with_optional_columns
from ledgerflow.operators.lookup import lookup_join
from ledgerflow.sources.scratch import scratch_scope

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Maps each feature, transformed to be roughly normal, to its standard deviation floor. The floor
# tolerates small deviations even when the feature is constant across all other documents.
_FEATURE_STDDEV_FLOORS = {
    "ln(word_chars / n_words)": 0.05,
    "sqrt(n_symbols / word_chars)": 0.03,
    "sqrt(n_capitals / word_chars)": 0.04,
    "sqrt(n_others / word_chars)": 0.04,
    "n_dup_lines / (n_lines + 1)": 0.05,
    "n_repeat_words / n_words": 0.05,
    "n_echoes / n_words": 0.04,
}
# Ratios are noisier in short texts. At this word count, the squared distance has a weight of 0.5.
_HALF_WEIGHT_WORDS = 40
_GLOBAL_STRATUM = "0L"


def _assign_strata(df: DataFrame, min_size: int) -> DataFrame:
    """Map each ``origin`` to a ``stratum``: itself or, if too small, its language or the corpus."""
    origin_counts = store(df.groupBy("language", "origin").count())
    language_counts = origin_counts.groupBy("language").agg(
        F.sum("count").alias("in_language")
    )
    stratum_sql = f"""CASE WHEN count >= {min_size} THEN origin
                       WHEN in_language >= {min_size} THEN language ELSE {_GLOBAL_STRATUM} END"""
    return lookup_join(origin_counts, language_counts, ["language"]).selectExpr(
        "origin", f"{stratum_sql} AS stratum"
    )


def evaluate_quality(
    documents: DataFrame,
    support: float = 0.6,
    false_positive_rate: float = 1e-4,
    min_stratum_size: int = 30,
) -> DataFrame:
    """Return each row's ``doc_id``, ``doc_key``, text statistics and ``kept`` flag.

    ``base_failed`` flags texts with fewer than 10 words, including null and empty texts, or with
    more than 20% of their words in repeated n-grams. The remaining rows, including duplicates, are
    used to estimate a robust center and covariance per ``lang`` and ``source``, based on the most
    concentrated ``support`` fraction. A row is kept if its Mahalanobis ``distance`` is within the
    threshold that normally distributed data exceeds with probability ``false_positive_rate``.

    A null or missing language or source is treated as a distinct value. Groups with fewer than
    ``min_stratum_size`` rows fall back to the estimate for their language across all sources. If
    that is also too small, they use the corpus-wide estimate, regardless of corpus size. Other
    columns are ignored.
    """
    keyed_df = with_optional_columns(documents, lang="string", source="string").select(
        "doc_id",
        document_key().alias("doc_key"),
        F.xxhash64("lang", F.isnull("lang")).alias("language"),
        F.xxhash64("lang", F.isnull("lang"), "source", F.isnull("source")).alias(
            "origin"
        ),
        "text",
    )
    n_features = len(_FEATURE_STDDEV_FLOORS)
    base_failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"

    with scratch_scope(documents.sparkSession):
        statistics = store(
            compute_text_statistics(
                keyed_df, ["doc_id", "doc_key", "language", "origin"]
            )
        )
        statistics = statistics.withColumn("base_failed", F.expr(base_failed_sql))
        strata = store(
            _assign_strata(statistics.where("NOT base_failed"), min_stratum_size)
        )
        features = store(
            lookup_join(statistics, strata, ["origin"])
            .withColumn("stratum", F.expr("if(base_failed, NULL, stratum)"))
            .withColumn(
                "x",
                F.expr(
                    f"if(base_failed, NULL, array({', '.join(_FEATURE_STDDEV_FLOORS)}))"
                ),
            )
        )
        memberships = features.where("NOT base_failed").selectExpr(
            f"explode(array(origin, language, {_GLOBAL_STRATUM})) AS stratum", "x"
        )
        active_strata = strata.select("stratum").distinct()
        points = store(
            lookup_join(memberships, active_strata, ["stratum"], "left_semi")
        )
        estimates = estimate_robust_covariance(
            points, list(_FEATURE_STDDEV_FLOORS.values()), support
        )

        weight = F.expr(f"n_words / (n_words + {_HALF_WEIGHT_WORDS})")
        threshold = chi_square_quantile(n_features, 1 - false_positive_rate) ** 0.5
        return store_result(
            lookup_join(features, estimates, ["stratum"])
            .withColumn(
                "distance",
                F.sqrt(F.abs(weight * squared_mahalanobis_distance(n_features))),
            )
            .withColumn(
                "kept",
                F.expr(f"NOT base_failed AND coalesce(distance <= {threshold}D, true)"),
            )
            .select(*statistics.drop("language", "origin").columns, "kept", "distance")
        )
