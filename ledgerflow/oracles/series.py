"""Time series of decoded prices.

There are only a few feeds, so these functions avoid sorting a feed's ticks in one task. Ticks are
either pre-aggregated to one row per feed and time bucket, or processed by skew-tolerant operators.
"""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.chain.logs import CHAIN_ORDER_COLUMNS, LOG_POSITION_COLUMNS
from ledgerflow.functions.decimals import peg_deviation_bps
from ledgerflow.functions.times import (
    HOUR,
    MINUTE,
    ceil_time,
    floor_time,
    shift_time,
    time_between,
    time_steps,
)
from ledgerflow.operators.folds import MOMENTS, aggregate_moments, sample_stddev
from ledgerflow.operators.lookup import (
    lookup_join,
    lookup_join_roles,
    explode_role_keys,
)
from ledgerflow.operators.sizing import broadcast_config
from ledgerflow.operators.sliding import Span, aggregate_sliding_windows
from ledgerflow.oracles.prices import get_prices_as_of
from ledgerflow.sources.scratch import materialize
from ledgerflow.transfers.identity import get_stable_tokens

OFF_PEG_THRESHOLD_BPS = 50

_TIMESTAMP_COLUMN = "block_timestamp_utc"


def select_stablecoin_ticks(prices: DataFrame, tokens: DataFrame) -> DataFrame:
    """Select the positive prices of each stablecoin ``token``."""
    feeds = get_stable_tokens(tokens).withColumnRenamed("feed_symbol", "symbol")
    return prices.where("price_scaled > 0").join(broadcast_config(feeds), "symbol")


def is_off_peg(price_column: str, threshold_bps: int = OFF_PEG_THRESHOLD_BPS) -> Column:
    """Check whether a price deviates from $1 by at least ``threshold_bps``; false if it is null."""
    margin = Decimal(threshold_bps) / 10_000
    return F.expr(
        f"({price_column} <= {1 - margin} OR {price_column} >= {1 + margin}) IS TRUE"
    )


def resample_prices_hourly(prices: DataFrame, key: str = "symbol") -> DataFrame:
    """Resample to a forward-filled hourly series between each key's first and last known price.

    ``price`` and ``price_ts`` are the latest values as of ``hour_ts``. ``ticks``, ``low`` and
    ``high`` cover the hour ending at ``hour_ts``, and are 0, null and null if it had no updates.
    """
    hourly_closes = (
        prices.where(f"{key} IS NOT NULL AND price_scaled IS NOT NULL")
        .groupBy(key, ceil_time(_TIMESTAMP_COLUMN, HOUR).alias("close_ts"))
        .agg(
            F.max(
                F.struct(_TIMESTAMP_COLUMN, *CHAIN_ORDER_COLUMNS, "price_scaled")
            ).alias("last"),
            F.count("*").alias("ticks"),
            F.min("price_scaled").alias("low"),
            F.max("price_scaled").alias("high"),
        )
    )
    next_close = F.lead("close_ts").over(Window.partitionBy(key).orderBy("close_ts"))
    series_end = shift_time(f"last.{_TIMESTAMP_COLUMN}", timedelta.resolution)
    return (
        hourly_closes.withColumn("until", F.coalesce(next_close, series_end))
        .withColumn("hour_ts", F.explode(time_steps("close_ts", "until", HOUR)))
        .selectExpr(
            key,
            "hour_ts",
            "last.price_scaled AS price",
            f"last.{_TIMESTAMP_COLUMN} AS price_ts",
            "IF(hour_ts = close_ts, ticks, 0) AS ticks",
            "IF(hour_ts = close_ts, low, NULL) AS low",
            "IF(hour_ts = close_ts, high, NULL) AS high",
        )
    )


def compute_lags_and_volatility(prices: DataFrame) -> DataFrame:
    """Return each positive price with its 5- and 30-minute lags and 30-minute rolling volatility."""
    ticks = materialize(
        prices.where("symbol IS NOT NULL AND price_scaled > 0").select(
            "symbol", "price_scaled", *LOG_POSITION_COLUMNS
        )
    )
    moments = ticks.groupBy("symbol", _TIMESTAMP_COLUMN).agg(
        aggregate_moments("price_scaled").alias("moments")
    )
    rolling_moments = aggregate_sliding_windows(
        moments,
        ticks,
        ["symbol"],
        _TIMESTAMP_COLUMN,
        {"30m": Span(back=30 * MINUTE)},
        MOMENTS,
    )

    lags = {"lag_5m": "ts_5m", "lag_30m": "ts_30m"}
    with_lag_times = ticks.withColumns(
        {f"ts_{n}m": shift_time(_TIMESTAMP_COLUMN, -n * MINUTE) for n in (5, 30)}
    )
    lagged_prices = materialize(
        get_prices_as_of(
            explode_role_keys(with_lag_times, _TIMESTAMP_COLUMN, lags, ["symbol"]),
            ticks,
        )
    )
    with_moments = lookup_join(
        with_lag_times, rolling_moments, ["symbol", _TIMESTAMP_COLUMN]
    )
    return lookup_join_roles(
        with_moments, lagged_prices, _TIMESTAMP_COLUMN, lags, ["symbol"]
    ).select(
        "symbol",
        _TIMESTAMP_COLUMN,
        "tx_hash",
        "log_index",
        "price_scaled",
        *(F.col(f"{lag}_price_scaled").alias(f"price_{lag}") for lag in lags),
        F.expr("bigint(moments_30m.n) AS ticks_30m"),
        sample_stddev("moments_30m").alias("volatility_30m"),
    )


def _bucket_ticks(
    ticks: DataFrame, key: str, max_gap: timedelta, *aggs: Column
) -> DataFrame:
    """Aggregate ticks into ``max_gap``-wide buckets, so longer gaps occur only between buckets."""
    time_window = Window.partitionBy(key).orderBy("first_ts")
    return (
        ticks.groupBy(key, floor_time(_TIMESTAMP_COLUMN, max_gap).alias("bucket"))
        .agg(
            F.min(_TIMESTAMP_COLUMN).alias("first_ts"),
            F.max(_TIMESTAMP_COLUMN).alias("last_ts"),
            *aggs,
        )
        .withColumn("previous_ts", F.lag("last_ts").over(time_window))
        .withColumn(
            "after_pause", F.col("first_ts") > shift_time("previous_ts", max_gap)
        )
    )


def find_feed_gaps(prices: DataFrame, max_gap: timedelta = 24 * HOUR) -> DataFrame:
    """Find gaps longer than ``max_gap`` between a feed's consecutive non-null prices."""
    ticks = prices.where("symbol IS NOT NULL AND price_scaled IS NOT NULL")
    return (
        _bucket_ticks(ticks, "symbol", max_gap)
        .where("after_pause")
        .selectExpr("symbol", "previous_ts AS gap_from", "first_ts AS gap_to")
        .withColumn("gap_hours", time_between("gap_from", "gap_to", HOUR))
    )


def find_depeg_episodes(
    prices: DataFrame,
    tokens: DataFrame,
    threshold_bps: int = OFF_PEG_THRESHOLD_BPS,
    max_gap: timedelta = 6 * HOUR,
) -> DataFrame:
    """Sessionize each stablecoin's off-peg prices into episodes, split at gaps over ``max_gap``."""
    off_peg_ticks = select_stablecoin_ticks(prices, tokens).where(
        is_off_peg("price_scaled", threshold_bps)
    )
    buckets = _bucket_ticks(
        off_peg_ticks,
        "token",
        max_gap,
        F.count("*").alias("ticks"),
        F.min("price_scaled").alias("low"),
        F.max("price_scaled").alias("high"),
    )
    episode_id = F.count_if("after_pause").over(
        Window.partitionBy("token").orderBy("first_ts")
    )
    low_deviation = peg_deviation_bps("min_price")
    high_deviation = peg_deviation_bps("max_price")
    return (
        buckets.withColumn("episode", episode_id)
        .groupBy("token", "episode")
        .agg(
            F.min("first_ts").alias("start_ts"),
            F.max("last_ts").alias("end_ts"),
            F.sum("ticks").alias("ticks"),
            F.min("low").alias("min_price"),
            F.max("high").alias("max_price"),
        )
        .withColumn(
            "peak_deviation_bps",
            F.when(
                high_deviation.isNotNull(), F.greatest(low_deviation, high_deviation)
            ),
        )
        .drop("episode")
    )
