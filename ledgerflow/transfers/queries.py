"""Predefined transfer queries over the input tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.functions.times import DEPEG_MONTH, Period
from ledgerflow.ledger import Ledger
from ledgerflow.plans.flows import label_by_file, standardize_files
from ledgerflow.plans.intake import validate_csv_delivery, ingest_csv_files
from ledgerflow.sources import tables
from ledgerflow.sources.warehouse import Warehouse
from ledgerflow.transfers import (
    classify,
    estimates,
    flows,
    labels,
    standardize,
    velocity,
)


def transfers_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize raw transfers with token symbols, lowercase addresses and normalized amounts."""
    ledger = Ledger(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    standardize_files(ledger, warehouse, ledger.path("raw_transfers"))
    return warehouse.read(tables.STANDARDIZED_STAGE).drop("source_file")


def transfers_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw transfers that cannot be standardized, with their source file and reason."""
    ledger = Ledger(spark, data_dir)
    return standardize.get_quarantined_rows(ledger.raw_transfers, ledger.tokens)


def csv_files_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each delivered CSV file, including any failure reason."""
    ledger = Ledger(spark, data_dir)
    return validate_csv_delivery(
        Warehouse.temporary(spark), ledger.csv_lines, ledger.tokens
    )


def csv_files_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the rows of valid CSV files, parsing each file with its own header."""
    ledger = Ledger(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    ingest_csv_files(warehouse, ledger.csv_lines, ledger.tokens)
    return warehouse.read_or_empty(tables.CSV_TRANSFERS).drop("source_file")


def transfers_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich standardized transfers with sender and receiver address types."""
    ledger = Ledger(spark, data_dir)
    labeled = label_by_file(ledger, ledger.standardized)
    return (
        Warehouse.temporary(spark)
        .store(tables.LABELED_STAGE, labeled)
        .drop("source_file")
    )


def transfers_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add category and direction to labeled transfers using mint, burn, pool and exchange rules."""
    ledger = Ledger(spark, data_dir)
    classified = classify.classify(label_by_file(ledger, ledger.standardized))
    return (
        Warehouse.temporary(spark)
        .store(tables.CLASSIFIED_STAGE, classified)
        .drop("source_file")
    )


def label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type history of each labeled address as validity intervals."""
    return labels.build_type_history(Ledger(spark, data_dir).labels)


def label_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most active unlabeled addresses as candidates for manual labeling."""
    ledger = Ledger(spark, data_dir)
    return labels.get_top_unlabeled_addresses(ledger.standardized, ledger.address_types)


def hourly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly transactions, volume and addresses by token, class and address types."""
    return flows.sum_hourly_flows(Ledger(spark, data_dir).classified)


def daily_flows_exact_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals as exact decimals to avoid floating-point precision loss."""
    return flows.sum_exact_flows(Ledger(spark, data_dir).classified)


def mint_burn_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily mints, burns and the cumulative supply change for each stablecoin."""
    ledger = Ledger(spark, data_dir)
    return flows.compute_supply_changes(ledger.standardized, ledger.tokens)


def transfer_anomaly_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transfers whose amount is missing, negative, dust or in the token's top 1%."""
    return classify.tag_anomalies(Ledger(spark, data_dir).classified)


def event_replay(
    spark: SparkSession, data_dir: str, period: Period = DEPEG_MONTH
) -> DataFrame:
    """Build gap-filled daily flow series per direction for charting a depeg period."""
    ledger = Ledger(spark, data_dir)
    transfers = ledger.classify_raw(ledger.raw_transfers.where(period.contains("ts")))
    return flows.build_replay_series(
        flows.sum_daily_flows(transfers), ledger.tokens, period
    )


def outflow_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the token's trailing pool outflow and inflow rates at each stablecoin transfer."""
    ledger = Ledger(spark, data_dir)
    return velocity.compute_pool_velocity(ledger.classified, ledger.tokens)


def amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50 and p90 amounts per token, which helps detect incorrect decimals."""
    return estimates.estimate_amount_quantiles(Ledger(spark, data_dir).standardized)


def flow_distinct_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct transactions and addresses per day and month from stored sketches."""
    sketches = estimates.build_activity_sketches(Ledger(spark, data_dir).standardized)
    stored_sketches = Warehouse.temporary(spark).store(
        tables.ACTIVITY_SKETCHES, sketches
    )
    return estimates.estimate_activity(stored_sketches)
