"""Extracting oracle logs and decoding them into prices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.chain.logs import (
    CHAIN_ORDER_COLUMNS,
    LOG_POSITION_COLUMNS,
    Selection,
    deduplicate_logs,
    select_logs,
    with_block_time,
)
from ledgerflow.functions.decimals import scale_down
from ledgerflow.functions.times import Period
from ledgerflow.functions.words import (
    WORD_BYTES,
    decode_hex,
    topic_to_word,
    word_at,
    word_to_decimal,
    word_to_decimal_string,
)
from ledgerflow.operators.asof import find_asof_matches
from ledgerflow.operators.sizing import broadcast_config

DEFAULT_FEED_DECIMALS = 8
FEED_DECIMALS_SQL = f"coalesce(decimals, {DEFAULT_FEED_DECIMALS})"

# Event kinds by where they encode the answer: the first data word or the second topic.
_ANSWER_IN_DATA = ("answer_updated", "new_transmission")
_ANSWER_IN_TOPIC = "answer_indexed"


def extract_price_updates(
    logs: DataFrame,
    blocks: DataFrame,
    aggregators: Selection,
    topics: Selection,
    period: Period,
) -> DataFrame:
    """Return the aggregators' raw price-update logs, deduplicated and with block timestamps."""
    timestamped_logs = with_block_time(
        select_logs(logs, aggregators, topics), blocks, period
    )
    return deduplicate_logs(
        timestamped_logs.selectExpr(
            "address AS feed_address", *LOG_POSITION_COLUMNS, "data"
        )
    )


def select_oracle_logs(logs: DataFrame, feeds: DataFrame, period: Period) -> DataFrame:
    """Select the feeds' aggregator and proxy logs, adding well-formed ``0x`` data as bytes.

    Duplicates are kept so that ``deduplicate_logs`` can run after decoding and shuffle numbers
    instead of strings.
    """
    contracts = feeds.selectExpr("explode(array(aggregator, proxy))")
    return (
        select_logs(logs, contracts, period=period)
        .selectExpr("address AS feed_address", *LOG_POSITION_COLUMNS, "topic0", "data")
        .withColumn(
            "data_bytes", F.when(F.expr("startswith(data, '0x')"), decode_hex("data"))
        )
    )


def scaled_price() -> Column:
    """Scale ``answer_raw`` to a USD price using the feed's ``decimals``."""
    return scale_down("answer_raw", FEED_DECIMALS_SQL)


def decode_prices(oracle_logs: DataFrame, feeds: DataFrame) -> DataFrame:
    """Decode logs from ``select_oracle_logs``: word 0 as the price and word 1 as its update time.

    Logs without a complete word are dropped. Proxy logs have a null ``symbol``.
    """
    feed_metadata = broadcast_config(feeds.select("aggregator", "symbol", "decimals"))
    return (
        oracle_logs.where(f"octet_length(data_bytes) >= {WORD_BYTES}")
        .withColumns(
            {
                "aggregator": F.lower("feed_address"),
                "answer": word_at("data_bytes", 0),
                "updated_at": word_at("data_bytes", 1),
            }
        )
        .join(feed_metadata, "aggregator", "left")
        .select(
            "aggregator",
            *LOG_POSITION_COLUMNS,
            "topic0",
            word_to_decimal_string("answer", signed=True).alias("answer_raw_str"),
            word_to_decimal_string("updated_at", signed=False).alias(
                "updated_at_raw_str"
            ),
            "symbol",
            "decimals",
            word_to_decimal("answer", signed=True).alias("answer_raw"),
        )
        .withColumn("price_scaled", scaled_price())
    )


def decode_answers(
    logs: DataFrame, event_topics: DataFrame, contracts: Selection | None = None
) -> DataFrame:
    """Decode the answers in all known price events according to each event's layout.

    Logs without an answer are dropped; ``answer_raw`` is null if it exceeds 38 digits.
    """
    price_topics = event_topics.where(
        F.col("event_kind").isin(*_ANSWER_IN_DATA, _ANSWER_IN_TOPIC)
    )
    is_indexed = F.col("event_kind") == _ANSWER_IN_TOPIC
    answer = F.when(is_indexed, topic_to_word("get(topics, 1)")).otherwise(
        word_at("payload", 0)
    )
    updated_at = F.when(is_indexed, word_at("payload", 0)).otherwise(
        word_at("payload", 1)
    )
    log_columns = ("contract", "event_kind", *LOG_POSITION_COLUMNS)
    words = (
        select_logs(logs, contracts)
        .join(broadcast_config(price_topics), "topic0")
        .withColumn("payload", decode_hex("data"))
        .select(*log_columns, answer.alias("answer"), updated_at.alias("updated_at"))
        .where("answer IS NOT NULL")
    )
    return deduplicate_logs(words).select(
        *log_columns,
        word_to_decimal("answer", signed=True).alias("answer_raw"),
        word_to_decimal("updated_at", signed=False).alias("updated_at_raw"),
    )


def get_prices_as_of(probes: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the as-of ``price_scaled`` for each distinct ``symbol`` and ``block_timestamp_utc``."""
    return find_asof_matches(
        probes,
        prices,
        ["symbol"],
        "block_timestamp_utc",
        ["price_scaled"],
        CHAIN_ORDER_COLUMNS,
    )


def latest_prices(prices: DataFrame) -> DataFrame:
    """Return each feed's latest price by timestamp, then chain order. Supports streaming input."""
    latest = F.max(
        F.struct("block_timestamp_utc", *CHAIN_ORDER_COLUMNS, "price_scaled")
    )
    return (
        prices.where("symbol IS NOT NULL")
        .groupBy("symbol")
        .agg(latest.alias("latest"))
        .select(
            "symbol",
            *(f"latest.{name}" for name in ("price_scaled", *LOG_POSITION_COLUMNS)),
        )
    )
