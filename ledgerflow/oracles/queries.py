"""Predefined oracle queries over the input tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.functions.times import DEPEG_MONTH, Period
from ledgerflow.ledger import Ledger
from ledgerflow.operators.sizing import sized
from ledgerflow.oracles import discovery, prices, proxies, series
from ledgerflow.sources import tables
from ledgerflow.sources.warehouse import Warehouse


def oracle_logs_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the price-update logs of the configured feeds, with block timestamps."""
    ledger = Ledger(spark, data_dir)
    updates = ledger.extract_price_updates(ledger.blocks)
    return Warehouse.temporary(spark).store(tables.ORACLE_UPDATE_LOGS, updates)


def oracle_logs_all_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all oracle aggregator and proxy logs, with their data as bytes."""
    return Warehouse.temporary(spark).store(
        tables.ORACLE_LOGS, Ledger(spark, data_dir).oracle_logs
    )


def oracle_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode oracle logs into exact USD prices per feed."""
    return Warehouse.temporary(spark).store(
        tables.ORACLE_PRICES, Ledger(spark, data_dir).prices
    )


def proxy_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each oracle proxy's aggregator history as block intervals."""
    timeline = Ledger(spark, data_dir).proxy_timeline()
    return Warehouse.temporary(spark).store(tables.PROXY_TIMELINE, timeline)


def feeds_as_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each oracle proxy's active aggregator at the start of each day."""
    ledger = Ledger(spark, data_dir)
    return proxies.get_daily_aggregators(
        ledger.proxy_timeline(), ledger.blocks, ledger.feeds
    )


def active_aggregator_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the active aggregator's answers per day and proxy, to explain days without prices."""
    ledger = Ledger(spark, data_dir)
    answers = prices.decode_answers(ledger.logs, ledger.event_topics)
    timeline = sized(ledger.proxy_timeline())
    daily_aggregators = proxies.get_daily_aggregators(
        timeline, ledger.blocks, ledger.feeds
    )
    price_history = proxies.build_price_history(answers, timeline, ledger.feeds)
    return proxies.count_daily_answers(daily_aggregators, price_history, ledger.feeds)


def oracle_prices_by_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's full price history, using the aggregator that was active at the time."""
    ledger = Ledger(spark, data_dir)
    answers = prices.decode_answers(ledger.logs, ledger.event_topics)
    return proxies.build_price_history(answers, ledger.proxy_timeline(), ledger.feeds)


def prices_carried_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an hourly price series per feed, forward-filling gaps with the last known price."""
    return series.resample_prices_hourly(Ledger(spark, data_dir).prices).drop(
        "low", "high"
    )


def price_lags_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each oracle price with its 5-minute and 30-minute lags and rolling volatility."""
    return series.compute_lags_and_volatility(Ledger(spark, data_dir).prices)


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than a day between a feed's price updates."""
    return series.find_feed_gaps(Ledger(spark, data_dir).prices)


def depeg_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes in which a stablecoin was at least 50 basis points off its peg."""
    ledger = Ledger(spark, data_dir)
    return series.find_depeg_episodes(ledger.prices, ledger.tokens)


def top_oracle_topics(
    spark: SparkSession, data_dir: str, period: Period = DEPEG_MONTH
) -> DataFrame:
    """Rank the most frequent oracle events in ``period``, to help choose which layouts to decode."""
    ledger = Ledger(spark, data_dir, period)
    return discovery.rank_topics(ledger.oracle_logs, ledger.event_topics)


def feed_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heuristically classify each price-emitting contract by its median price."""
    ledger = Ledger(spark, data_dir)
    answers = prices.decode_answers(ledger.logs, ledger.event_topics)
    return discovery.identify_feeds(answers, ledger.feeds)
