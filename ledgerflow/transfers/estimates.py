"""Approximate statistics computed from bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.times import utc_date

# 2^14 HyperLogLog registers: at most 16 KiB per sketch, and a standard error of 0.8%.
SKETCH_LOG_REGISTERS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def estimate_amount_quantiles(standardized: DataFrame) -> DataFrame:
    """Estimate the p50 and p90 amounts per token, which helps detect incorrect decimals."""
    quantiles = F.percentile_approx("amount_norm", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        standardized.groupBy("token")
        .agg(F.count("amount_norm").alias("amount_count"), quantiles.alias("quantiles"))
        .selectExpr(
            "token", "amount_count", "quantiles[0] AS p50", "quantiles[1] AS p90"
        )
    )


def build_activity_sketches(standardized: DataFrame) -> DataFrame:
    """Build mergeable HLL sketches of transactions and addresses per file, UTC day and token."""
    tx_sketch, sender_sketch, receiver_sketch = (
        F.hll_sketch_agg(name, SKETCH_LOG_REGISTERS)
        for name in ("tx_hash", "from_addr", "to_addr")
    )
    return standardized.groupBy(
        "source_file", utc_date("ts").alias("date"), "token"
    ).agg(
        F.count("*").alias("row_count"),
        tx_sketch.alias("tx_sketch"),
        F.hll_union(sender_sketch, receiver_sketch).alias("address_sketch"),
    )


def estimate_activity(sketches: DataFrame) -> DataFrame:
    """Estimate distinct transactions and addresses per day and month by merging sketches."""
    periods = (
        "stack(2, 'day', date, 'month', trunc(date, 'MM')) AS (grain, period_start)"
    )
    return (
        sketches.selectExpr("*", periods)
        .groupBy("grain", "period_start", "token")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("tx_sketch")).alias("tx_estimate"),
            F.hll_sketch_estimate(F.hll_union_agg("address_sketch")).alias(
                "address_estimate"
            ),
        )
    )
