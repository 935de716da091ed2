"""Predefined queries that run each batch job in a temporary warehouse and return its output."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.times import DAY, DEPEG_DAYS, STUDY_PERIOD, Period
from ledgerflow.ledger import Ledger
from ledgerflow.operators.frames import create_literal_df
from ledgerflow.plans import (
    backfill,
    corrections,
    flows,
    price_history,
    publish,
    risk_build,
)
from ledgerflow.plans.sql_guard import run_guarded
from ledgerflow.plans.window_check import check_window
from ledgerflow.pools.swaps import value_swaps
from ledgerflow.quality.transfers import extent
from ledgerflow.sources import tables
from ledgerflow.sources.scratch import materialize
from ledgerflow.sources.warehouse import Warehouse

# Backfill the depeg first, then the periods before and after it.
BACKFILL_SLICES = (
    Period(date(2023, 3, 10), date(2023, 3, 12)),
    Period(STUDY_PERIOD.start, date(2023, 3, 10)),
    Period(date(2023, 3, 12), STUDY_PERIOD.end),
)


def transfers_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export stablecoin transfers, partitioned by chain, token and date."""
    warehouse = Warehouse.temporary(spark)
    publish.export_transfers(Ledger(spark, data_dir), warehouse)
    return warehouse.read(tables.TRANSFER_EXPORT)


def daily_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full batch pipeline from raw files to totals per day, token and class."""
    ledger = Ledger(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    flows.run_flows(ledger, warehouse, ledger.path("raw_transfers"))
    return warehouse.read(tables.FLOWS_STAGE)


def daily_flows_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily flows incrementally by file; a transaction spanning two files is counted twice."""
    ledger = Ledger(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    flows.load_incremental(ledger, warehouse, ledger.raw_transfers)
    return warehouse.read(tables.FLOWS_STAGE)


def run_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts, time and block ranges, content hash and schema version per source file."""
    ledger = Ledger(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    flows.record_in_manifest(ledger, warehouse, ledger.raw_transfers)
    return warehouse.read(tables.RUN_MANIFEST)


def tables_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three tables twice and return their daily totals, to check idempotency."""
    ledger = Ledger(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    outputs = publish.compute_outputs(ledger)
    outputs[tables.DAILY_FLOWS.name] = materialize(outputs[tables.DAILY_FLOWS.name])
    publish.publish(warehouse, outputs)
    publish.publish(warehouse, outputs)
    return publish.compute_daily_totals(warehouse)


def transfers_range_read(
    spark: SparkSession, data_dir: str, period: Period = DEPEG_DAYS
) -> DataFrame:
    """Return counts and bounds per token from a partition-pruned read of published transfers."""
    warehouse = Warehouse.temporary(spark)
    table = tables.CLASSIFIED_TRANSFERS
    publish.publish(
        warehouse, {table.name: Ledger(spark, data_dir).classified}, [table.name]
    )
    by_token = warehouse.read_period(table, period).groupBy("token")
    return by_token.agg(F.count("*").alias("row_count"), *extent())


def daily_flows_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest source file into the published daily flows and flag the reloaded dates."""
    ledger = Ledger(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    raw = ledger.raw_transfers
    is_new = F.col("source_file") == raw.agg(F.max("source_file")).first()[0]
    outputs = publish.compute_outputs(
        ledger.with_inputs(raw_transfers=raw.where(~is_new))
    )
    publish.publish(
        warehouse, outputs, [tables.CLASSIFIED_TRANSFERS.name, tables.DAILY_FLOWS.name]
    )
    dates = corrections.merge_late_rows(ledger, warehouse, raw.where(is_new))
    return warehouse.read(tables.DAILY_FLOWS).withColumn(
        "reloaded", F.col("date").isin(dates)
    )


def risk_tables_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full risk build from blocks to the feature view and summarize each table."""
    return risk_build.build_risk_tables(
        Ledger(spark, data_dir), Warehouse.temporary(spark)
    )


def raw_logs_backfill(
    spark: SparkSession, data_dir: str, slices: Sequence[Period] = BACKFILL_SLICES
) -> DataFrame:
    """Backfill raw logs in overlapping date slices and count rows per day and emitting contract."""
    warehouse = Warehouse.temporary(spark)
    backfill.backfill(Ledger(spark, data_dir), warehouse, slices)
    return backfill.describe_raw_layer(warehouse, reduce(Period.spanning, slices))


def price_history_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild prices from the proxy timeline and report daily USD volume and changes per pool."""
    ledger = Ledger(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    price_history.rebuild_price_history(ledger, warehouse)
    baseline = value_swaps(ledger.swaps, ledger.whitelist, ledger.tokens, ledger.prices)
    return price_history.compare_valuations(
        warehouse.read(tables.VALUED_SWAPS), baseline
    )


def golden_window_check(
    spark: SparkSession,
    data_dir: str,
    token: str = "alder",
    period: Period = DEPEG_DAYS,
) -> DataFrame:
    """Rebuild one token's depeg window in isolation and reconcile it with the full build."""
    ledger = Ledger(spark, data_dir)
    return check_window(
        ledger, Warehouse.temporary(spark), token, period, ledger.features
    ).report


def sql_guarded_run(
    spark: SparkSession,
    data_dir: str,
    token: str = "alder",
    period: Period = DEPEG_DAYS,
) -> DataFrame:
    """Run sample queries on the published tables through the SQL guard and report each outcome."""
    # Use a separate session to avoid overwriting the caller's temp views.
    ledger = Ledger(spark, data_dir)
    warehouse = Warehouse.temporary(spark.newSession())
    outputs = publish.compute_outputs(ledger)
    warehouse.replace_all(
        {
            tables.CLASSIFIED_TRANSFERS: outputs[tables.CLASSIFIED_TRANSFERS.name],
            tables.DAILY_FLOWS: outputs[tables.DAILY_FLOWS.name],
            tables.BLOCKS: ledger.blocks,
        }
    )
    date_filter = f"date BETWEEN '{period.start}' AND '{period.end}'"
    transfers_sql = f"SELECT count(*) FROM classified_transfers WHERE {date_filter}"
    sample_queries = {
        "transfers": (transfers_sql, {}),
        "flows": (f"SELECT count(*) FROM daily_flows WHERE {date_filter}", {}),
        "block": (
            f"SELECT block_at_or_before(TIMESTAMP '{period.start + DAY} 00:00:00Z')",
            {},
        ),
        "unbounded": (
            f"SELECT count(*) FROM classified_transfers WHERE token = '{token}'",
            {},
        ),
        "either": (f"{transfers_sql} OR token = '{token}'", {}),
        "union": (
            f"SELECT count(*) FROM (SELECT date FROM classified_transfers WHERE {date_filter}"
            " UNION ALL SELECT date FROM daily_flows)",
            {},
        ),
        "dry_run": (transfers_sql, {"dry_run": True}),
        "limited": (transfers_sql, {"max_bytes": 1}),
    }
    outcomes = []
    for name, (statement, options) in sample_queries.items():
        guard_result = run_guarded(warehouse, statement, **options)
        result = guard_result.rows.first()[0] if guard_result.rows else None
        outcomes.append(
            (name, guard_result.status.value, result, guard_result.estimated_bytes)
        )
    schema = "statement string, status string, result bigint, estimated_bytes bigint"
    return create_literal_df(spark, outcomes, schema)
