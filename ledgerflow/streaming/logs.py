"""Streaming jobs over event log files that tolerate arbitrarily late and out-of-order data.

Jobs that need block timestamps read blocks as a second stream. Logs whose block has not arrived are
buffered in a pending table and retried on every micro-batch from either stream.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.chain.logs import deduplicate_logs, select_logs
from ledgerflow.compliance.freezes import (
    decode_freeze_logs,
    get_latest_states,
    get_state_changes,
)
from ledgerflow.functions.times import Period
from ledgerflow.ledger import Ledger
from ledgerflow.operators.frames import union_all
from ledgerflow.operators.lookup import lookup_join
from ledgerflow.operators.sizing import broadcast_config
from ledgerflow.oracles.prices import decode_prices, latest_prices, select_oracle_logs
from ledgerflow.sources import tables
from ledgerflow.sources.files import stream_files
from ledgerflow.sources.inputs import INPUT_SCHEMAS
from ledgerflow.sources.scratch import materialize
from ledgerflow.sources.warehouse import Table, Warehouse, get_affected_partitions
from ledgerflow.streaming.settings import Arrivals, start_stream


def _read_input_stream(
    ledger: Ledger, name: str, pattern: str, arrivals: Arrivals
) -> DataFrame:
    return stream_files(
        ledger.spark, pattern, INPUT_SCHEMAS[name], arrivals.files_per_batch
    )


def _filter_source_logs(ledger: Ledger, logs: DataFrame) -> DataFrame:
    """Filter logs by event kind and contract, tagging each with its extract name as ``source``."""
    emitters = {
        ("oracle", "answer_updated"): ledger.feeds.selectExpr("aggregator AS contract"),
        ("pool", "swap"): ledger.contracts_of("swaps"),
        ("freeze", "freeze"): ledger.contracts_of("freezes"),
    }
    sources = union_all(
        contracts.selectExpr(
            "lower(contract) AS contract",
            f"'{kind}' AS event_kind",
            f"'{name}' AS source",
        )
        for (name, kind), contracts in emitters.items()
    )
    return (
        select_logs(logs)
        .join(broadcast_config(ledger.event_topics), "topic0")
        .join(broadcast_config(sources.distinct()), ["contract", "event_kind"])
        .withColumnRenamed("contract", "emitter")
    )


def _start_block_join_stream(
    name: str,
    ledger: Ledger,
    warehouse: Warehouse,
    arrivals: Arrivals,
    sources: tuple[str, ...],
    state_tables: tuple[Table, Table],
    write_logs: Callable[[DataFrame], None],
) -> StreamingQuery:
    """Join logs from ``sources`` to their blocks and pass matches to ``write_logs`` at least once.

    ``state_tables`` holds the pending logs table and the received blocks table.
    """
    pending_table, blocks_table = state_tables

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        blocks = batch.where("is_block").withColumnRenamed(
            "block_timestamp", "block_timestamp_utc"
        )
        warehouse.append_missing(
            blocks_table, blocks.dropDuplicates(["block_number"]), ["block_number"]
        )

        new_logs = _filter_source_logs(ledger, batch.where("is_block IS NULL")).where(
            F.col("source").isin(*sources)
        )
        pending_logs = materialize(
            deduplicate_logs(
                pending_table.conform(new_logs).union(
                    warehouse.read_or_empty(pending_table)
                )
            )
        )
        block_partitions = get_affected_partitions(
            blocks_table, blocks_table.with_derived(pending_logs)
        )
        block_timestamps = warehouse.read_partitions(
            blocks_table, block_partitions
        ).drop(*blocks_table.derived)
        joined_logs = materialize(
            lookup_join(pending_logs, block_timestamps, ["block_number"])
        )
        write_logs(joined_logs.where("block_timestamp_utc IS NOT NULL"))
        warehouse.replace(
            pending_table, joined_logs.where("block_timestamp_utc IS NULL")
        )

    logs = _read_input_stream(ledger, "event_logs", arrivals.pattern, arrivals)
    blocks = _read_input_stream(
        ledger, "chain_blocks", ledger.path("chain_blocks"), arrivals
    )
    combined_stream = logs.unionByName(
        blocks.withColumn("is_block", F.lit(True)), allowMissingColumns=True
    )
    return start_stream(combined_stream, name, warehouse, arrivals, write_batch)


def start_log_intake(
    ledger: Ledger, warehouse: Warehouse, arrivals: Arrivals
) -> StreamingQuery:
    """Append each oracle, swap and freeze log exactly once, when its block timestamp is available.

    Logs from blocks before the ledger's period are dropped. No end date is applied.
    """
    is_since_start = Period.since(ledger.period.start).contains("block_timestamp_utc")

    def append_logs(logs: DataFrame) -> None:
        warehouse.append_missing(
            tables.DELIVERED_LOGS, logs.where(is_since_start), ["tx_hash", "log_index"]
        )

    sources = ("oracle", "pool", "freeze")
    state_tables = (tables.PENDING_LOGS, tables.ARRIVED_BLOCKS)
    return _start_block_join_stream(
        "log_intake", ledger, warehouse, arrivals, sources, state_tables, append_logs
    )


def start_freeze_snapshot(
    ledger: Ledger,
    warehouse: Warehouse,
    arrivals: Arrivals,
    buckets: int = tables.SNAPSHOT_BUCKETS,
) -> StreamingQuery:
    """Maintain each address's blacklist state, rewriting only the buckets that a batch affects.

    Each state is stored with its chain position, so a late event never overwrites a newer state.
    An existing snapshot whose bucket count differs from ``buckets`` is rebucketed first.
    """
    snapshot_table = tables.freeze_snapshot(buckets)
    warehouse.recover(snapshot_table)
    existing = warehouse.read_or_empty(snapshot_table)
    if not existing.where(
        F.col("bucket") != snapshot_table.derived["bucket"]()
    ).isEmpty():
        warehouse.replace(snapshot_table, existing)

    def update_snapshot(logs: DataFrame) -> None:
        freeze_logs = logs.where(
            ledger.history.contains("block_timestamp_utc")
        ).selectExpr("*", "emitter AS contract", "get(topics, 0) AS topic0")
        changes = get_state_changes(
            decode_freeze_logs(freeze_logs, ledger.freeze_topics)
        )
        states = materialize(snapshot_table.conform(get_latest_states(changes)))
        if affected_buckets := get_affected_partitions(snapshot_table, states):
            warehouse.rewrite(
                snapshot_table,
                lambda df: get_latest_states(df.union(states)),
                affected_buckets,
            )

    state_tables = (tables.PENDING_FREEZES, tables.FREEZE_BLOCKS)
    return _start_block_join_stream(
        "freeze_states",
        ledger,
        warehouse,
        arrivals,
        ("freeze",),
        state_tables,
        update_snapshot,
    )


def start_latest_prices(
    ledger: Ledger, warehouse: Warehouse, arrivals: Arrivals
) -> StreamingQuery:
    """Upsert the latest price for each feed. Spark's state store holds one row per feed."""

    def write_batch(updated_prices: DataFrame, _batch_id: int) -> None:
        warehouse.upsert(tables.LATEST_PRICES, updated_prices, ["symbol"])

    logs = _read_input_stream(ledger, "event_logs", arrivals.pattern, arrivals)
    prices = decode_prices(
        select_oracle_logs(logs, ledger.feeds, ledger.history), ledger.feeds
    )
    return start_stream(
        latest_prices(prices),
        "latest_prices",
        warehouse,
        arrivals,
        write_batch,
        "update",
    )
