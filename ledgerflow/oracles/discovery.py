"""Profiling of oracle events and classification of price feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.decimals import scale_down
from ledgerflow.operators.ranking import exact_quantile, top_n
from ledgerflow.operators.sizing import broadcast_config, sized
from ledgerflow.oracles.prices import FEED_DECIMALS_SQL

# A median USD price in this range suggests a stablecoin; one above the threshold, a volatile token.
STABLE_PRICE_RANGE = (0.9, 1.1)
VOLATILE_PRICE_THRESHOLD = 100


def rank_topics(
    oracle_logs: DataFrame, event_topics: DataFrame, limit: int = 50
) -> DataFrame:
    """Return the most frequent ``topic0`` values, with their event kind where known."""
    counts = (
        oracle_logs.groupBy("topic0")
        .agg(F.count("*").alias("log_count"))
        .join(broadcast_config(event_topics), "topic0", "left")
        .select("topic0", "event_kind", "log_count")
    )
    return top_n(counts, limit, F.desc("log_count"), "topic0")


def identify_feeds(answers: DataFrame, feeds: DataFrame) -> DataFrame:
    """Heuristically classify each emitter from ``decode_answers`` by its exact median price."""
    raw_answers = sized(answers.selectExpr("contract AS aggregator", "answer_raw"))
    median = F.col("median_price")
    classification = (
        F.when(median.between(*STABLE_PRICE_RANGE), "stable")
        .when(median > VOLATILE_PRICE_THRESHOLD, "volatile")
        .otherwise("unknown")
    )
    return (
        exact_quantile(raw_answers, ["aggregator"], "answer_raw", 0.5)
        .join(broadcast_config(feeds), "aggregator", "left")
        .withColumn("median_price", scale_down("quantile", FEED_DECIMALS_SQL, "DOUBLE"))
        .select(
            F.col("aggregator").alias("emitter"),
            F.col("symbol").alias("listed_symbol"),
            F.col("n").alias("answers"),
            median,
            classification.alias("guess"),
            F.isnull("symbol").alias("is_heuristic"),
        )
    )
