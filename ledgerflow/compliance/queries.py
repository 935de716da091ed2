"""Built-in blacklist and sanctions queries over the input tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.compliance import allowances, freezes, sanctions, screening
from ledgerflow.ledger import Ledger
from ledgerflow.plans.intake import ingest_sanctions
from ledgerflow.sources import tables
from ledgerflow.sources.warehouse import Warehouse
from ledgerflow.transfers.identity import deduplicate_transfers


def freeze_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return token blacklist and freeze events with the affected address and policy action."""
    events = Ledger(spark, data_dir).freeze_events
    return Warehouse.temporary(spark).store(tables.FREEZE_EVENTS, events)


def freeze_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blacklist state of each address and token as block intervals."""
    return Ledger(spark, data_dir).blacklist_timeline


def freeze_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest blacklist state of each address and token."""
    return freezes.blacklist_snapshot(Ledger(spark, data_dir).freeze_events)


def freeze_policy_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals between repeats of the same policy action per address and token."""
    return freezes.policy_timeline(Ledger(spark, data_dir).freeze_events)


def freeze_transition_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid blacklist events: repeated states, unmatched delistings and missing subjects."""
    return freezes.find_transition_anomalies(Ledger(spark, data_dir).freeze_events)


def blacklisted_at_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each transfer's sender and receiver if blacklisted for its token as of its block."""
    ledger = Ledger(spark, data_dir)
    flagged = screening.with_blacklist_flags(
        ledger.standardized, ledger.blacklist_timeline
    )
    detail_cols = ("block_number", "token", "from_addr", "to_addr")
    return deduplicate_transfers(
        flagged, *detail_cols, "from_blacklisted", "to_blacklisted"
    )


def same_block_freezes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers involving an address in the same block as one of its freeze events."""
    ledger = Ledger(spark, data_dir)
    return screening.find_transfers_in_freeze_blocks(
        ledger.standardized, ledger.freeze_events
    )


def freeze_window_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize an address's transfers in the day before and the day after it was blacklisted."""
    ledger = Ledger(spark, data_dir)
    return screening.summarize_activity_around_listings(
        ledger.standardized, ledger.freeze_events
    )


def sanctions_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sanctions dimension from the ledger addresses in the downloaded lists."""
    warehouse = Warehouse.temporary(spark)
    ingest_sanctions(warehouse, Ledger(spark, data_dir).sanction_lines)
    return warehouse.read(tables.SANCTIONS)


def sanctions_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which each address was on each sanctions list."""
    return sanctions.build_listing_intervals(Ledger(spark, data_dir).sanction_lines)


def address_risk_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one risk source per address over time, by priority: freeze, sanction, then label."""
    return Ledger(spark, data_dir).risk_timeline


def allowance_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spending allowances granted by owners, flagging sudden large increases."""
    ledger = Ledger(spark, data_dir)
    return allowances.track_allowances(
        ledger.logs, ledger.topics("approval"), ledger.tokens
    )
