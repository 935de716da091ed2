"""Streaming jobs over incoming transfer files.

Rows and their duplicates can arrive arbitrarily late, so no watermark could safely evict state.
These streams are therefore stateless and deduplicate against the date-partitioned output tables. A
duplicate has the same date as its original, so each batch looks up keys only in the affected
partitions and aggregates incrementally. Tokens, labels, sanctions and blacklists are read when the
stream starts.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.compliance.screening import risk_alerts
from ledgerflow.functions.times import floor_time, utc_date
from ledgerflow.ledger import Ledger
from ledgerflow.operators.actions import run_concurrently
from ledgerflow.operators.compact import while_packed
from ledgerflow.operators.frames import any_of
from ledgerflow.operators.lookup import lookup_join
from ledgerflow.sources import tables
from ledgerflow.sources.scratch import materialize
from ledgerflow.sources.transfer_files import stream_transfer_files
from ledgerflow.sources.warehouse import Warehouse, get_affected_partitions
from ledgerflow.streaming.settings import Arrivals, start_stream
from ledgerflow.transfers.flows import FLOW_KEY, merge_file_flows
from ledgerflow.transfers.identity import TRANSFER_KEY
from ledgerflow.transfers.standardize import get_quarantined_rows
from ledgerflow.transfers.velocity import (
    WINDOW_DURATION,
    outflow_windows,
    pool_outflows,
)


def start_transfer_stream(
    name: str,
    warehouse: Warehouse,
    arrivals: Arrivals,
    write_batch: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Run ``write_batch`` on every micro-batch of raw transfers."""
    raw = stream_transfer_files(
        warehouse.spark, arrivals.pattern, arrivals.files_per_batch
    )
    return start_stream(raw, name, warehouse, arrivals, write_batch)


def start_classifying(
    ledger: Ledger, warehouse: Warehouse, arrivals: Arrivals
) -> StreamingQuery:
    """Append each transfer exactly once to either the classified table or the quarantine table."""
    key = list(TRANSFER_KEY)

    def deduplicate(transfers: DataFrame) -> DataFrame:
        return while_packed(transfers, lambda packed: packed.dropDuplicates(key))

    def write_batch(raw: DataFrame, _batch_id: int) -> None:
        outputs = {
            tables.CLASSIFIED_TRANSFERS: deduplicate(ledger.classify_raw(raw)),
            tables.QUARANTINED_TRANSFERS: deduplicate(
                get_quarantined_rows(raw, ledger.tokens)
            ),
        }
        append_tasks = (
            partial(warehouse.append_missing, *output, key)
            for output in outputs.items()
        )
        run_concurrently(ledger.spark, append_tasks)

    return start_transfer_stream(
        "classified_transfers", warehouse, arrivals, write_batch
    )


def add_to_daily_flows(
    warehouse: Warehouse, classified: DataFrame, batch_id: int
) -> None:
    """Idempotently merge one batch into the daily flows.

    Each batch stores partial aggregates, counting only transactions not seen in an earlier batch.
    Daily totals are summed from these few rows, so earlier transfers are never re-aggregated.
    """
    key = [*FLOW_KEY, "tx_hash"]
    current_batch_id = F.lit(batch_id)
    tx_amounts = materialize(
        classified.withColumn("date", utc_date("ts"))
        .groupBy(*key)
        .agg(F.sum("amount_norm").alias("amount"))
    )
    affected_dates = get_affected_partitions(tables.FLOW_TRANSACTIONS, tx_amounts)
    existing_txs = warehouse.read_partitions(tables.FLOW_TRANSACTIONS, affected_dates)
    matched_txs = lookup_join(
        existing_txs, tx_amounts, key, "left_semi"
    ).withColumnRenamed("batch_id", "first_batch")
    txs_with_first_batch = lookup_join(tx_amounts, materialize(matched_txs), key)

    batch_flows = txs_with_first_batch.groupBy(*FLOW_KEY).agg(
        F.count_if(
            F.coalesce("first_batch", current_batch_id) == current_batch_id
        ).alias("tx_count"),
        F.expr("coalesce(sum(amount), 0) AS total_amount"),
        current_batch_id.alias("batch_id"),
    )
    new_txs = txs_with_first_batch.where("first_batch IS NULL").withColumn(
        "batch_id", current_batch_id
    )
    warehouse.append(tables.FLOW_TRANSACTIONS, new_txs)
    warehouse.append_missing(tables.BATCH_FLOWS, batch_flows, [*FLOW_KEY, "batch_id"])
    totals = merge_file_flows(
        warehouse.read_partitions(tables.BATCH_FLOWS, affected_dates)
    )
    warehouse.replace_partitions(tables.STREAMED_DAILY_FLOWS, totals)


def start_daily_flows(
    ledger: Ledger, warehouse: Warehouse, arrivals: Arrivals
) -> StreamingQuery:
    """Incrementally update the daily flows, with exact transaction counts across batches."""

    def write_batch(raw: DataFrame, batch_id: int) -> None:
        add_to_daily_flows(warehouse, ledger.classify_raw(raw), batch_id)

    return start_transfer_stream("daily_flows", warehouse, arrivals, write_batch)


def _build_time_range_filter(windows: DataFrame) -> Column:
    """Build a predicate covering the windows with one ``ts`` range per day, for data skipping."""
    daily_bounds = windows.groupBy(utc_date("window_start")).agg(
        F.min(F.unix_micros("window_start")), F.max(F.unix_micros("window_end")) - 1
    )
    predicates = (
        F.col("ts").between(*(F.timestamp_micros(F.lit(bound)) for bound in bounds))
        for _, *bounds in daily_bounds.collect()
    )
    return any_of(list(predicates))


def start_outflow_windows(
    ledger: Ledger, warehouse: Warehouse, arrivals: Arrivals
) -> StreamingQuery:
    """Upsert five-minute pool outflows, recomputing only the windows that a batch affects."""
    window_key = ["token", "window_start"]

    def write_batch(raw: DataFrame, _batch_id: int) -> None:
        outflows = materialize(pool_outflows(ledger.classify_raw(raw), ledger.tokens))
        affected_windows = outflow_windows(outflows)
        time_filter = _build_time_range_filter(affected_windows)
        affected_dates = warehouse.append_missing(
            tables.POOL_OUTFLOWS, outflows, TRANSFER_KEY, time_filter
        )
        stored_outflows = warehouse.read_partitions(
            tables.POOL_OUTFLOWS, affected_dates
        ).where(time_filter)
        windowed_outflows = stored_outflows.withColumn(
            "window_start", floor_time("ts", WINDOW_DURATION)
        )
        affected_outflows = lookup_join(
            windowed_outflows,
            affected_windows.select(*window_key),
            window_key,
            "left_semi",
        )
        warehouse.upsert(
            tables.OUTFLOW_WINDOWS, outflow_windows(affected_outflows), window_key
        )

    return start_transfer_stream("outflow_windows", warehouse, arrivals, write_batch)


def start_risk_alerts(
    ledger: Ledger, warehouse: Warehouse, arrivals: Arrivals
) -> StreamingQuery:
    """Append one alert for each transfer with a sanctioned or blacklisted party."""
    sanctions = materialize(ledger.sanctions.select("address", "source"))
    timeline = materialize(ledger.blacklist_timeline)

    def write_batch(raw: DataFrame, _batch_id: int) -> None:
        alerts = risk_alerts(ledger.standardize_raw(raw), sanctions, timeline)
        warehouse.append_missing(tables.RISK_ALERTS, alerts, TRANSFER_KEY)

    return start_transfer_stream("risk_alerts", warehouse, arrivals, write_batch)
