"""Hourly early-warning signals and 24-hour-ahead depeg labels for each stablecoin."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerflow.functions.decimals import peg_deviation_bps
from ledgerflow.functions.times import (
    HOUR,
    MINUTE,
    ceil_time,
    to_micros,
    shift_time,
    time_between,
    time_steps,
)
from ledgerflow.oracles.series import (
    resample_prices_hourly,
    is_off_peg,
    select_stablecoin_ticks,
)
from ledgerflow.transfers.classify import Direction
from ledgerflow.transfers.identity import deduplicate_transfers, filter_stable_transfers

HORIZON_HOURS = 24
SIGNALS = ("deviation_bps", "dex_out_share")


def hourly_range_window(start: int, end: int) -> WindowSpec:
    """Return a per-token window from ``start`` to ``end`` hours after ``hour_ts``, inclusive.

    Each token has one row per hour, so partition size depends on the time range, not on volume.
    """
    window = Window.partitionBy("token").orderBy(F.unix_micros("hour_ts"))
    return window.rangeBetween(to_micros(start * HOUR), to_micros(end * HOUR))


def aggregate_hourly_activity(classified: DataFrame, tokens: DataFrame) -> DataFrame:
    """Count ``transfers`` and ``dex_outs`` per stablecoin in the hour ending at ``hour_ts``."""
    stable_transfers = filter_stable_transfers(classified, tokens).withColumns(
        {
            "hour_ts": ceil_time("ts", HOUR),
            "leaves": F.expr(f"direction = '{Direction.DEX_OUT}'"),
        }
    )
    return (
        deduplicate_transfers(stable_transfers, "token", "hour_ts", "leaves")
        .groupBy("token", "hour_ts")
        .agg(F.count("*").alias("transfers"), F.count_if("leaves").alias("dex_outs"))
    )


def compute_hourly_signals(
    activity: DataFrame, prices: DataFrame, tokens: DataFrame
) -> DataFrame:
    """Compute hourly signals per stablecoin, labeled with whether it depegs within 24 hours.

    The signals are the peg deviation and the share of transfers in the trailing 24 hours that
    were pool outflows. ``depeg_ahead`` is null when fewer than 24 hours of prices follow.
    """
    forward_window = hourly_range_window(1, HORIZON_HOURS)
    trailing_window = hourly_range_window(1 - HORIZON_HOURS, 0)
    deviation = F.coalesce(
        peg_deviation_bps("price").cast("double"), F.expr("(double(price) - 1) * 10000")
    )
    has_depeg = F.max(is_off_peg("low") | is_off_peg("high")).over(forward_window)
    transfers, dex_outs = (
        F.sum(name).over(trailing_window) for name in ("transfers", "dex_outs")
    )
    return (
        resample_prices_hourly(select_stablecoin_ticks(prices, tokens), "token")
        .join(activity, ["token", "hour_ts"], "full")
        .select(
            "token",
            "hour_ts",
            deviation.alias("deviation_bps"),
            F.zeroifnull(transfers).alias("transfers_24h"),
            F.zeroifnull(dex_outs / transfers).alias("dex_out_share"),
            F.when(
                F.count("price").over(forward_window) == HORIZON_HOURS, has_depeg
            ).alias("depeg_ahead"),
        )
        .where("deviation_bps IS NOT NULL")
    )


def explode_lookback_hours(episodes: DataFrame, lookback: timedelta) -> DataFrame:
    """Explode each episode (``token``, ``start_ts``) to one row per whole hour in its lookback."""
    return (
        episodes.select(
            "token", "start_ts", shift_time("start_ts", -lookback).alias("earliest")
        )
        .withColumn("earliest", ceil_time("earliest", HOUR))
        .withColumn(
            "hour_ts", F.explode_outer(time_steps("earliest", "start_ts", HOUR))
        )
        .drop("earliest")
    )


def compute_lead_times(
    episodes: DataFrame,
    signals: DataFrame,
    threshold: float = 0.2,
    lookback: timedelta = 48 * HOUR,
) -> DataFrame:
    """Compute the count and lead time of ``dex_out_share`` alerts before each depeg episode."""
    alerts = signals.where(F.col("dex_out_share") >= threshold).selectExpr(
        "token", "hour_ts", "hour_ts AS alert_ts"
    )
    return (
        explode_lookback_hours(episodes, lookback)
        .join(alerts, ["token", "hour_ts"], "left")
        .groupBy("token", "start_ts")
        .agg(
            F.count("alert_ts").alias("alert_hours"),
            F.min("alert_ts").alias("first_alert_ts"),
        )
        .withColumn("lead_minutes", time_between("first_alert_ts", "start_ts", MINUTE))
    )
