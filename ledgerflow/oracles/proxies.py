"""History of the active aggregator for each feed's permanent proxy address."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.chain.blocks import with_block_at_or_before
from ledgerflow.chain.logs import (
    CHAIN_ORDER_COLUMNS,
    LOG_POSITION_COLUMNS,
    Selection,
    deduplicate_logs,
    select_logs,
)
from ledgerflow.functions.times import DAY, Period, ceil_time, utc_date
from ledgerflow.functions.words import topic_to_address
from ledgerflow.operators.asof import find_interval_matches
from ledgerflow.operators.frames import cross_join_config
from ledgerflow.operators.lookup import lookup_join
from ledgerflow.operators.ordered import order_within_keys
from ledgerflow.operators.sizing import broadcast_config, sized
from ledgerflow.oracles.prices import scaled_price

OPEN_END_BLOCK = 2**63 - 1


def build_proxy_timeline(
    logs: DataFrame, proxies: Selection, topics: Selection, period: Period | None = None
) -> DataFrame:
    """Build one half-open block interval per change of a proxy's aggregator."""
    changes = select_logs(logs, proxies, topics, period).select(
        F.col("contract").alias("proxy"),
        topic_to_address("get(topics, 2)").alias("aggregator"),
        *LOG_POSITION_COLUMNS,
    )
    return (
        order_within_keys(deduplicate_logs(changes), ["proxy"], CHAIN_ORDER_COLUMNS)
        .following(next_block="block_number", to_ts_excl="block_timestamp_utc")
        .rows.selectExpr(
            "proxy",
            "aggregator",
            "block_number AS from_block",
            f"coalesce(next_block, {OPEN_END_BLOCK}) AS to_block_excl",
            "block_timestamp_utc AS from_ts",
            "to_ts_excl",
        )
    )


def _proxy_feeds(feeds: DataFrame) -> DataFrame:
    """Return each proxy's ``symbol`` and ``decimals``, taken from its first feed by symbol."""
    first_feeds = feeds.groupBy("proxy").agg(
        F.expr("min(struct(symbol, decimals)) AS feed")
    )
    return broadcast_config(first_feeds.select("proxy", "feed.*"))


def with_active_aggregator(
    df: DataFrame, block_column: str, timeline: DataFrame
) -> DataFrame:
    """Add the ``aggregator`` that each row's ``proxy`` pointed to as of ``block_column``."""
    active_aggregators = find_interval_matches(
        df, timeline, ["proxy"], block_column, ["aggregator"]
    )
    return lookup_join(df, active_aggregators, ["proxy", block_column])


def get_daily_aggregators(
    timeline: DataFrame, blocks: DataFrame, feeds: DataFrame
) -> DataFrame:
    """Return each proxy's active aggregator at the start of each day that has blocks."""
    timeline = sized(timeline)
    end_of_day_blocks = (
        blocks.groupBy(ceil_time("block_timestamp_utc", DAY))
        .agg(F.expr("max(struct(block_timestamp_utc, block_number)) AS block"))
        .select("block.*")
    )
    day_starts = blocks.selectExpr(
        "block_date AS date",
        "timestamp_seconds(unix_date(block_date) * 86400L) AS midnight",
    ).distinct()
    days = with_block_at_or_before(day_starts, "midnight", end_of_day_blocks)
    proxies = feeds.groupBy("proxy").agg(F.min("symbol").alias("symbol"))
    proxy_days = cross_join_config(
        days.selectExpr("date", "block_number AS as_of_block"),
        proxies.join(timeline, "proxy", "left_semi"),
    )
    listed_aggregators = broadcast_config(
        feeds.selectExpr("aggregator", "true AS is_listed")
    )
    return (
        with_active_aggregator(sized(proxy_days), "as_of_block", timeline)
        .join(listed_aggregators, "aggregator", "left")
        .selectExpr(
            "date",
            "proxy",
            "symbol",
            "as_of_block",
            "aggregator",
            "is_listed IS TRUE AS is_listed",
        )
    )


def count_daily_answers(
    aggregators: DataFrame, prices: DataFrame, feeds: DataFrame
) -> DataFrame:
    """Count the answers from ``build_price_history`` per day, proxy and active aggregator.

    Every row from ``get_daily_aggregators`` appears, even with zero answers. A day on which the
    aggregator changed has a row for each one that answered. This distinguishes a feed with no
    updates from one that is not configured.
    """
    group_keys = ["date", "proxy", "symbol", "aggregator"]
    answers = prices.withColumn("date", utc_date("block_timestamp_utc")).selectExpr(
        *group_keys, "1 AS n"
    )
    listed_aggregators = broadcast_config(
        feeds.selectExpr("aggregator", "true AS is_listed")
    )
    return (
        answers.union(aggregators.selectExpr(*group_keys, "0"))
        .groupBy(*group_keys)
        .agg(F.sum("n").alias("answers"))
        .join(listed_aggregators, "aggregator", "left")
        .selectExpr(*group_keys, "is_listed IS TRUE AS is_listed", "answers")
    )


def build_price_history(
    answers: DataFrame, timeline: DataFrame, feeds: DataFrame
) -> DataFrame:
    """Build each feed's price history from the output of ``decode_answers``.

    Only answers from the aggregator that was active at the time are included.
    """
    timeline = sized(timeline)
    proxy_aggregators = timeline.selectExpr(
        "proxy", "aggregator AS contract"
    ).distinct()
    candidates = sized(lookup_join(answers, proxy_aggregators, ["contract"], "inner"))
    return (
        with_active_aggregator(candidates, "block_number", timeline)
        .where("aggregator = contract")
        .join(_proxy_feeds(feeds), "proxy", "left")
        .select(
            "proxy",
            "symbol",
            "aggregator",
            "event_kind",
            *LOG_POSITION_COLUMNS,
            "answer_raw",
            "updated_at_raw",
            scaled_price().alias("price_scaled"),
        )
    )
