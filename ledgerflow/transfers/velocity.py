"""Stablecoin outflow and inflow rates for DEX pools."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.times import MINUTE, floor_time, shift_time
from ledgerflow.operators.compact import pack_hex, unpack_hex
from ledgerflow.operators.folds import SUM
from ledgerflow.operators.lookup import lookup_join
from ledgerflow.operators.sizing import sized
from ledgerflow.operators.sliding import Span, aggregate_sliding_windows
from ledgerflow.transfers.classify import Direction
from ledgerflow.transfers.identity import (
    TRANSFER_KEY,
    deduplicate_transfers,
    filter_stable_transfers,
)

WINDOW_DURATION = 5 * MINUTE

_POOL_DIRECTIONS = (Direction.DEX_OUT, Direction.DEX_IN)


def compute_pool_velocity(
    classified: DataFrame, tokens: DataFrame, minutes: Sequence[int] = (5, 30)
) -> DataFrame:
    """Compute pool outflow and inflow rates, in tokens per minute, at each stablecoin transfer.

    Returns ``dex_out_<n>m`` and ``dex_in_<n>m`` columns for each window length in ``minutes``.
    Each trailing window ends at the transfer's timestamp, inclusive.
    """
    join_keys = ["token", "ts"]
    transfers = sized(
        filter_stable_transfers(classified, tokens).select(
            pack_hex("tx_hash").alias("tx_hash"),
            "log_index",
            *join_keys,
            "direction",
            "amount_norm",
        )
    )
    is_pool_transfer = F.col("direction").isin(
        [direction.value for direction in _POOL_DIRECTIONS]
    )
    pool_transfers = transfers.where(is_pool_transfer).distinct()
    direction_sums = (
        F.expr(
            f"sum(IF(direction = '{direction}', amount_norm, NULL)) AS {direction.lower()}"
        )
        for direction in _POOL_DIRECTIONS
    )
    spans = {f"{n}m": Span(back=n * MINUTE) for n in minutes}
    window_sums = aggregate_sliding_windows(
        pool_transfers.groupBy(join_keys).agg(*direction_sums),
        transfers,
        ["token"],
        "ts",
        spans,
        SUM,
    )
    rate_exprs = (
        f"coalesce({direction.lower()}_{n}m, 0) / {n} AS {direction.lower()}_{n}m"
        for direction in _POOL_DIRECTIONS
        for n in minutes
    )
    # Duplicates match on every column, so the shuffle for the join also co-locates them.
    return (
        lookup_join(transfers.select(*TRANSFER_KEY, *join_keys), window_sums, join_keys)
        .distinct()
        .withColumn("tx_hash", unpack_hex("tx_hash"))
        .selectExpr(*TRANSFER_KEY, "ts", "token", *rate_exprs)
    )


def pool_outflows(classified: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return deduplicated stablecoin transfers out of pools."""
    outflows = filter_stable_transfers(classified, tokens).where(
        f"direction = '{Direction.DEX_OUT}'"
    )
    return deduplicate_transfers(outflows, "ts", "token", "amount_norm")


def outflow_windows(
    outflows: DataFrame, duration: timedelta = WINDOW_DURATION
) -> DataFrame:
    """Count and sum ``pool_outflows`` per token in tumbling windows."""
    return (
        outflows.groupBy("token", floor_time("ts", duration).alias("window_start"))
        .agg(
            F.count("*").alias("transfers"),
            F.expr("coalesce(sum(amount_norm), 0) AS outflow"),
        )
        .select(
            "token",
            "window_start",
            shift_time("window_start", duration).alias("window_end"),
            "transfers",
            "outflow",
            (F.col("outflow") / (duration / MINUTE)).alias("outflow_per_minute"),
        )
    )
