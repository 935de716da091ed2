"""Predefined data quality reports over the input tables in ``data_dir``."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.ledger import Ledger
from ledgerflow.operators.frames import missing_columns, union_all
from ledgerflow.plans import checks
from ledgerflow.plans.flows import replace_outputs
from ledgerflow.quality import coverage, flows, transfers
from ledgerflow.sources.transfer_files import RAW_COLUMNS
from ledgerflow.sources.warehouse import Warehouse
from ledgerflow.transfers.csv_files import standardize_csv_files, validate_csv_files
from ledgerflow.transfers.flows import merge_file_flows, sum_daily_flows
from ledgerflow.transfers.standardize import LINEAGE_COLUMNS


def stage_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, rows and duplicates in the raw, standardized, labeled and classified stages."""
    ledger = Ledger(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    replace_outputs(ledger, warehouse, ledger.raw_transfers)
    checks.describe_stages(warehouse)
    return checks.compare_stage_counts(warehouse, ledger.raw_transfers)


def _standardize_with_source_columns(ledger: Ledger) -> DataFrame:
    """Return the standardized Parquet transfers, dropping columns missing from the source files."""
    source_df = ledger.spark.read.parquet(
        ledger.path("raw_transfers"), mergeSchema=True
    )
    missing = missing_columns(source_df, RAW_COLUMNS)
    return ledger.standardized.drop(
        *missing, *["amount_norm"] * ("amount_raw" in missing)
    )


def _report_per_input(
    ledger: Ledger, report_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    validation_results = validate_csv_files(ledger.csv_lines, ledger.tokens)
    inputs = {
        "parquet": _standardize_with_source_columns(ledger),
        "csv": standardize_csv_files(
            ledger.csv_lines, validation_results, ledger.tokens
        ),
    }
    return union_all(
        report_fn(df.drop(*LINEAGE_COLUMNS)).select(F.lit(name).alias("input"), "*")
        for name, df in inputs.items()
    )


def transfer_validity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report negative amounts, invalid addresses, duplicates and time range for Parquet and CSV."""
    return checks.log_profiles(
        _report_per_input(Ledger(spark, data_dir), transfers.check_validity)
    )


def transfer_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each standard column's presence and null rate for the Parquet and CSV inputs."""
    return _report_per_input(Ledger(spark, data_dir), transfers.profile_columns)


def sample_reconcile(
    spark: SparkSession,
    data_dir: str,
    sample_files: int = checks.DEFAULT_SAMPLE_FILES,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Reconcile daily flows recomputed from the first ``sample_files`` files against the totals."""
    ledger = Ledger(spark, data_dir)
    sample = ledger.classify_raw(
        flows.select_first_files(ledger.raw_transfers, sample_files)
    )
    if totals is None:
        totals = merge_file_flows(sum_daily_flows(ledger.classified, ["source_file"]))
    return flows.reconcile(sum_daily_flows(sample), totals)


def sample_reconcile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the differences, missing keys and violations found by the sample reconciliation."""
    return flows.summarize_reconciliation(sample_reconcile(spark, data_dir))


def duplicate_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate transfers so that repeated loads can be traced to their source files."""
    return transfers.find_duplicates(Ledger(spark, data_dir).raw_transfers)


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fraction of transfers with a labeled sender, a labeled receiver, or either."""
    return transfers.compute_label_coverage(Ledger(spark, data_dir).labeled)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent categories and directions."""
    return transfers.get_most_frequent_classes(Ledger(spark, data_dir).classified)


def random_preview(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample three random rows from the full transfer export."""
    return transfers.sample_rows(
        Ledger(spark, data_dir).raw_transfers, seed=seed
    ).select(*RAW_COLUMNS)


def flow_combination_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days with flows for each (token, category, direction) combination."""
    return flows.count_combination_days(Ledger(spark, data_dir).daily_flows)


def missing_flow_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List (date, stablecoin, category, direction) combinations missing from the daily flows."""
    ledger = Ledger(spark, data_dir)
    return flows.find_missing_combinations(ledger.daily_flows, ledger.tokens)


def block_alignment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transfers and logs with an unknown block or a block timestamp mismatch, per day."""
    ledger = Ledger(spark, data_dir)
    tables = {
        "raw_transfers": ledger.raw_transfers,
        "event_logs": ledger.logs.withColumnRenamed("block_timestamp", "ts"),
    }
    return coverage.check_block_alignment(tables, ledger.chain_blocks)


def source_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily row counts and decode failure rates for the oracle, pool and freeze sources."""
    ledger = Ledger(spark, data_dir)
    sources = (ledger.prices, ledger.swaps, ledger.freeze_events)
    return coverage.compute_source_coverage(*sources, ledger.blocks)


def oracle_symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count decoded prices with no feed symbol and list the feeds that reported, per day."""
    return coverage.compute_symbol_coverage(Ledger(spark, data_dir).prices)


def feature_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the features for dropped or duplicated transfers and report match rates, per day."""
    ledger = Ledger(spark, data_dir)
    return coverage.compute_match_rates(
        ledger.features, ledger.standardized, ledger.period
    )
