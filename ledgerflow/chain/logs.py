"""Filter event logs by contract and event topic."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.times import Period
from ledgerflow.functions.words import (
    split_into_words,
    decode_hex,
    word_to_address,
    word_to_decimal,
    word_to_decimal_string,
)
from ledgerflow.operators.lookup import lookup_join
from ledgerflow.operators.sizing import broadcast_config

CHAIN_ORDER_COLUMNS = ("block_number", "log_index", "tx_hash")
LOG_POSITION_COLUMNS = ("block_number", "block_timestamp_utc", "tx_hash", "log_index")

# Addresses or topics to filter on, as a collection or a single-column config table.
Selection = DataFrame | Collection[str]


def select_event_topics(event_topics: DataFrame, *kinds: str) -> DataFrame:
    """Return the event signatures (``topic0``) for the given event kinds."""
    return event_topics.where(F.col("event_kind").isin(*kinds)).select("topic0")


def select_logs(
    logs: DataFrame,
    contracts: Selection | None = None,
    topics: Selection | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Filter logs by contract, first topic and period, using each log's own timestamp.

    Contracts match case-insensitively and topics match exactly. Adds ``contract`` (the
    lowercase address) and ``topic0``. Logs are not deduplicated.
    """
    selected = logs.selectExpr(
        "address",
        "lower(address) AS contract",
        "get(topics, 0) AS topic0",
        "block_number",
        "block_timestamp AS block_timestamp_utc",
        "transaction_hash AS tx_hash",
        "log_index",
        "topics",
        "data",
    )
    if period is not None:
        selected = selected.where(period.contains("block_timestamp_utc"))
    if isinstance(topics, DataFrame):
        selected = selected.join(
            broadcast_config(topics.toDF("topic0")), "topic0", "left_semi"
        )
    elif topics is not None:
        selected = selected.where(F.col("topic0").isin(list(topics)))
    if isinstance(contracts, DataFrame):
        contract_keys = contracts.toDF("contract").selectExpr(
            "lower(contract) AS contract"
        )
        selected = selected.join(
            broadcast_config(contract_keys), "contract", "left_semi"
        )
    elif contracts is not None:
        selected = selected.where(
            F.col("contract").isin([address.lower() for address in contracts])
        )
    return selected


def block_range_predicate(blocks: DataFrame, period: Period) -> Column:
    """Return a block number range predicate for the period, which Spark pushes down to the scan.

    A log's own timestamp can't be used for this because it may differ from its block's.
    """
    period_blocks = blocks.where(period.contains("block_timestamp_utc"))
    min_block, max_block = period_blocks.agg(
        F.min("block_number"), F.max("block_number")
    ).first()
    return F.col("block_number").between(min_block, max_block)


def prefilter_logs(
    logs: DataFrame, contracts: DataFrame, blocks: DataFrame, period: Period
) -> DataFrame:
    """Return the contracts' raw logs that may be in the period by block number or log timestamp."""
    candidates = logs.where(
        block_range_predicate(blocks, period) | period.contains("block_timestamp")
    )
    matches_contract = F.expr("lower(address) = lower(contract)")
    return candidates.join(
        broadcast_config(contracts.toDF("contract")), matches_contract, "left_semi"
    )


def with_block_time(logs: DataFrame, blocks: DataFrame, period: Period) -> DataFrame:
    """Replace each log's timestamp with its block's, keeping logs whose block is in the period."""
    period_blocks = blocks.where(period.contains("block_timestamp_utc"))
    return lookup_join(
        logs.where(block_range_predicate(blocks, period)).drop("block_timestamp_utc"),
        period_blocks.select("block_number", "block_timestamp_utc"),
        ["block_number"],
        "inner",
    )


def deduplicate_logs(logs: DataFrame) -> DataFrame:
    """Drop duplicate logs caused by repeated loads.

    Streaming input is returned unchanged: deduplication would need unbounded state, and its
    consumers keep the latest log per key, so duplicates don't affect them.
    """
    return logs if logs.isStreaming else logs.dropDuplicates(["tx_hash", "log_index"])


def decode_all_words(logs: DataFrame) -> DataFrame:
    """Explode log data into one row per word, decoded as unsigned int, signed int and address."""
    payloads = logs.select(
        F.col("transaction_hash").alias("tx_hash"),
        "log_index",
        decode_hex("data").alias("payload"),
    )
    words = deduplicate_logs(payloads).select(
        "tx_hash",
        "log_index",
        F.posexplode(split_into_words("payload")).alias("slot", "word"),
    )
    return words.select(
        "tx_hash",
        "log_index",
        F.col("slot").cast("bigint"),
        word_to_decimal_string("word", signed=False).alias("uint_value"),
        word_to_decimal_string("word", signed=True).alias("int_value"),
        word_to_decimal("word", signed=True).alias("int_number"),
        word_to_address("word").alias("address_value"),
    )
