"""Query wrappers that run each streaming job on all available input and return its output table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.chain.logs import LOG_POSITION_COLUMNS
from ledgerflow.compliance.freezes import SNAPSHOT_COLUMNS
from ledgerflow.ledger import Ledger
from ledgerflow.operators.actions import run_concurrently
from ledgerflow.plans import models
from ledgerflow.risk.signing import DEFAULT_THRESHOLD
from ledgerflow.sources import tables
from ledgerflow.sources.warehouse import Table, Warehouse
from ledgerflow.streaming import logs, signing, transfers
from ledgerflow.streaming.settings import Arrivals


def _run_stream_to_completion(
    ledger: Ledger,
    source: str,
    start_query: Callable[[Ledger, Warehouse, Arrivals], StreamingQuery],
    output_table: Table,
) -> DataFrame:
    warehouse = Warehouse.temporary(ledger.spark)
    start_query(ledger, warehouse, Arrivals(ledger.path(source))).awaitTermination()
    return warehouse.read_or_empty(output_table).drop(
        "source_file", *output_table.derived
    )


def stream_classified_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize, label and classify each incoming transfer exactly once."""
    ledger = Ledger(spark, data_dir)
    return _run_stream_to_completion(
        ledger,
        "raw_transfers",
        transfers.start_classifying,
        tables.CLASSIFIED_TRANSFERS,
    )


def stream_daily_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily flows from a stream, with exact transaction counts across batches."""
    ledger = Ledger(spark, data_dir)
    return _run_stream_to_completion(
        ledger,
        "raw_transfers",
        transfers.start_daily_flows,
        tables.STREAMED_DAILY_FLOWS,
    )


def stream_outflow_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pool outflows per stablecoin in five-minute windows, including late data."""
    ledger = Ledger(spark, data_dir)
    return _run_stream_to_completion(
        ledger, "raw_transfers", transfers.start_outflow_windows, tables.OUTFLOW_WINDOWS
    )


def stream_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each incoming transfer with a sanctioned or blacklisted party."""
    ledger = Ledger(spark, data_dir)
    return _run_stream_to_completion(
        ledger, "raw_transfers", transfers.start_risk_alerts, tables.RISK_ALERTS
    )


def stream_freeze_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address's current blacklist state from a stream of out-of-order logs."""
    ledger = Ledger(spark, data_dir)
    states = _run_stream_to_completion(
        ledger, "event_logs", logs.start_freeze_snapshot, tables.FREEZE_SNAPSHOT
    )
    return states.select(*SNAPSHOT_COLUMNS)


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price for each oracle feed from a stream of logs."""
    ledger = Ledger(spark, data_dir)
    return _run_stream_to_completion(
        ledger, "event_logs", logs.start_latest_prices, tables.LATEST_PRICES
    )


def stream_log_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest oracle, swap and freeze logs, leaving each pending until its block arrives."""
    ledger = Ledger(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    logs.start_log_intake(
        ledger, warehouse, Arrivals(ledger.path("event_logs"))
    ).awaitTermination()
    delivered, pending = (
        warehouse.read_or_empty(table).selectExpr("*", f"'{status}' AS status")
        for status, table in (
            ("delivered", tables.DELIVERED_LOGS),
            ("pending", tables.PENDING_LOGS),
        )
    )
    return delivered.unionByName(pending, allowMissingColumns=True).select(
        "source", "status", "emitter", *LOG_POSITION_COLUMNS, "topics", "data"
    )


def signing_request_scores(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Train and save the models, then score and flag stablecoin transfers as signing requests."""
    ledger = Ledger(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    experiments = models.prepare_experiments(ledger)
    trained_models = run_concurrently(
        spark,
        (partial(models.train, experiment) for experiment in experiments.values()),
    )
    for name, model in zip(experiments, trained_models, strict=True):
        models.save_model(warehouse, name, model)
    config = Arrivals(ledger.path("raw_transfers"))
    signing.start_signing_decisions(
        ledger, warehouse, config, threshold, experiments=experiments
    ).awaitTermination()
    return warehouse.read_or_empty(tables.SIGNING_DECISIONS).drop(
        "seconds_to_decision", "date"
    )
