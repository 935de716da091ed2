"""Samples for the peg model: point-in-time features for each token and hour."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.times import DAY, HOUR, ceil_time, to_micros
from ledgerflow.operators.sizing import broadcast_config
from ledgerflow.pools.whitelist import get_traded_tokens
from ledgerflow.risk.signals import HORIZON_HOURS, hourly_range_window

PEG_FEATURES = (
    "log_deviation",
    "dex_out_share_24h",
    "dex_out_share_6h",
    "liquidity_shift_24h",
    "liquidity_shift_6h",
)

_RECENT_HOURS = 6
_LIQUIDITY_BASELINE_WINDOW = 30 * DAY
# Clip each pool's hourly log-liquidity shift to this magnitude to limit the effect of outliers.
_MAX_SHIFT = 3


def aggregate_hourly_liquidity(
    swaps: DataFrame, whitelist: DataFrame, tokens: DataFrame
) -> DataFrame:
    """Sum the pools' ``swaps`` and swap-weighted log-liquidity ``shift`` per token and hour.

    Each pool's shift is relative to its own 30-day rolling mean, so pools of different sizes are
    comparable.
    """
    baseline_window = (
        Window.partitionBy("pool")
        .orderBy(F.unix_micros("hour_ts"))
        .rangeBetween(-to_micros(_LIQUIDITY_BASELINE_WINDOW), 0)
    )
    return (
        swaps.where("liquidity > 0")
        .groupBy("pool", ceil_time("block_timestamp_utc", HOUR).alias("hour_ts"))
        .agg(F.count("*").alias("swaps"), F.expr("avg(ln(liquidity)) AS depth"))
        .withColumn("shift", F.col("depth") - F.avg("depth").over(baseline_window))
        .join(broadcast_config(get_traded_tokens(whitelist, tokens)), "pool")
        .groupBy("token", "hour_ts")
        .agg(
            F.sum("swaps").alias("swaps"),
            F.expr(
                f"sum(swaps * greatest(least(shift, {_MAX_SHIFT}), -{_MAX_SHIFT})) AS shift"
            ),
        )
    )


def _smoothed_rolling_mean(sum_column: str, count_column: str, hours: int) -> Column:
    """Compute a trailing mean, adding one pseudo-observation of 0 to smooth sparse windows."""
    window = hourly_range_window(1 - hours, 0)
    return F.zeroifnull(
        F.sum(sum_column).over(window) / (F.sum(count_column).over(window) + 1)
    )


def build_peg_samples(
    signals: DataFrame, activity: DataFrame, liquidity: DataFrame
) -> DataFrame:
    """Build ``PEG_FEATURES`` with the ``depeg_ahead`` label for each row of the hourly signals."""
    join_keys = ["token", "hour_ts"]
    features = {"log_deviation": F.log1p("deviation_bps")}
    for hours in (HORIZON_HOURS, _RECENT_HOURS):
        features[f"dex_out_share_{hours}h"] = _smoothed_rolling_mean(
            "dex_outs", "transfers", hours
        )
        features[f"liquidity_shift_{hours}h"] = _smoothed_rolling_mean(
            "shift", "swaps", hours
        )
    return (
        signals.join(activity, join_keys, "full")
        .join(liquidity, join_keys, "full")
        .withColumns(features)
        .where("deviation_bps IS NOT NULL")
        .select(*join_keys, "depeg_ahead", *PEG_FEATURES)
    )
