"""Decode token contract blacklist events and derive blacklist state from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.chain.logs import (
    CHAIN_ORDER_COLUMNS,
    LOG_POSITION_COLUMNS,
    Selection,
    deduplicate_logs,
    select_logs,
    with_block_time,
)
from ledgerflow.functions.times import Period
from ledgerflow.functions.words import (
    decode_hex,
    topic_to_address,
    word_to_address,
    word_at,
)
from ledgerflow.operators.ordered import order_within_keys
from ledgerflow.operators.sizing import broadcast_config

BLACKLIST_ON = "blacklist_on"
BLACKLIST_OFF = "blacklist_off"
IS_LISTING = f"action = '{BLACKLIST_ON}'"
SNAPSHOT_COLUMNS = ("token", "subject", "is_blacklisted", "last_update_block")

_STATE_CHANGE_ACTIONS_SQL = f"('{BLACKLIST_ON}', '{BLACKLIST_OFF}')"
_INTERVAL_COLUMNS = ("from_block", "to_block_excl", "from_ts", "to_ts_excl")


def extract_freeze_events(
    logs: DataFrame,
    blocks: DataFrame,
    tokens: Selection,
    topics: DataFrame,
    period: Period,
) -> DataFrame:
    """Return the given tokens' freeze events whose block is in the period."""
    freeze_logs = select_logs(logs, tokens, topics.select("topic0"))
    return decode_freeze_logs(with_block_time(freeze_logs, blocks, period), topics)


def decode_freeze_logs(logs: DataFrame, topics: DataFrame) -> DataFrame:
    """Decode ``select_logs`` output into deduplicated events with the affected address and action.

    ``topics`` maps each freeze event's ``topic0`` to its ``policy_action``. Some tokens encode
    the ``subject`` in the second topic and others in the first data word.
    """
    policy_actions = broadcast_config(topics.select("topic0", "policy_action"))
    events = (
        logs.join(policy_actions, "topic0")
        .withColumn("payload", decode_hex("data"))
        .withColumn("word", word_at("payload", 0))
        .withColumn(
            "subject",
            F.coalesce(topic_to_address("get(topics, 1)"), word_to_address("word")),
        )
        .selectExpr(
            "contract AS token",
            "topic0 AS event_sig",
            "subject",
            f"IF(policy_action IN {_STATE_CHANGE_ACTIONS_SQL}, policy_action, 'other') AS action",
            "policy_action",
            *LOG_POSITION_COLUMNS,
        )
    )
    return deduplicate_logs(events)


def _select_blacklist_events(events: DataFrame) -> DataFrame:
    changes = events.where(f"action IN {_STATE_CHANGE_ACTIONS_SQL}")
    return changes.selectExpr("token", "subject", "action", *LOG_POSITION_COLUMNS)


def _build_state_intervals(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        order_within_keys(_select_blacklist_events(events), keys, CHAIN_ORDER_COLUMNS)
        .following(to_block_excl="block_number", to_ts_excl="block_timestamp_utc")
        .rows.withColumnsRenamed(
            {"block_number": "from_block", "block_timestamp_utc": "from_ts"}
        )
    )


def blacklist_timeline(events: DataFrame) -> DataFrame:
    """Return state intervals per token and subject, from each blacklist on/off event to the next."""
    return _build_state_intervals(events, ["token", "subject"]).selectExpr(
        "token", "subject", *_INTERVAL_COLUMNS, f"{IS_LISTING} AS is_blacklisted"
    )


def policy_timeline(events: DataFrame) -> DataFrame:
    """Return the interval from each blacklist on/off event to the next with the same action."""
    return _build_state_intervals(events, ["token", "subject", "action"]).selectExpr(
        "token", "subject", f"{IS_LISTING} AS is_on", *_INTERVAL_COLUMNS
    )


def get_state_changes(events: DataFrame) -> DataFrame:
    """Return the state of the token and subject after each blacklist on/off event."""
    return _select_blacklist_events(events).selectExpr(
        "token",
        "subject",
        f"{IS_LISTING} AS is_blacklisted",
        "block_number AS last_update_block",
        "log_index",
        "tx_hash",
    )


def get_latest_states(states: DataFrame) -> DataFrame:
    """Return the latest ``get_state_changes`` row per token and subject, by chain order."""
    latest = F.max(
        F.struct("last_update_block", "log_index", "tx_hash", "is_blacklisted")
    )
    return (
        states.groupBy("token", "subject")
        .agg(latest.alias("last"))
        .select("token", "subject", "last.*")
    )


def blacklist_snapshot(events: DataFrame) -> DataFrame:
    """Return the latest blacklist state for each token and subject."""
    return get_latest_states(get_state_changes(events)).select(*SNAPSHOT_COLUMNS)


def find_transition_anomalies(events: DataFrame) -> DataFrame:
    """Find events with a missing subject, a delisting with no prior listing, or a repeated state."""
    reason = f"""CASE WHEN subject IS NULL THEN 'no_subject'
                      WHEN previous_action IS NULL AND NOT ({IS_LISTING}) THEN 'off_without_on'
                      WHEN previous_action = action THEN IF({IS_LISTING}, 'double_on', 'double_off')
                 END"""
    return (
        order_within_keys(
            _select_blacklist_events(events), ["token", "subject"], CHAIN_ORDER_COLUMNS
        )
        .previous(previous_action="action", previous_block="block_number")
        .rows.selectExpr(
            "token",
            "subject",
            "action",
            "block_number",
            "tx_hash",
            "log_index",
            f"{reason} AS anomaly_reason",
            "IF(subject IS NULL, NULL, previous_block) AS previous_block",
        )
        .where("anomaly_reason IS NOT NULL")
    )
