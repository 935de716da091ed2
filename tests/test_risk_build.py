"""Test failure handling, step skipping and resuming in the layered risk build."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ledgerflow import Period
from ledgerflow.functions.times import DEPEG_DAYS
from ledgerflow.plans.backfill import backfill
from ledgerflow.plans.price_history import rebuild_price_history
from ledgerflow.plans.risk_build import build_risk_tables
from ledgerflow.plans.window_check import check_window
from ledgerflow.sources import tables
from ledgerflow.sources.scratch import materialize
from tests.support.comparison import assert_same_rows
from tests.support.rows import list_data_files, collect_tuples, utc


def with_missing_inputs(ledger, *inputs):
    return replace(
        ledger, paths=dict.fromkeys(inputs, f"{ledger.data_dir}/absent.parquet")
    )


def get_non_ok_statuses(report):
    return dict(report.where("status != 'ok'").select("table_name", "status").collect())


def test_build_isolates_source_failures_and_resumes(ledger, warehouse, expected):
    report = build_risk_tables(
        with_missing_inputs(ledger, "pool_configs", "sanction_lines"), warehouse
    )
    assert get_non_ok_statuses(report) == {
        "fact_swaps_raw": "failed",
        "v_prs_crs_features": "failed",
    }
    assert warehouse.read(tables.RUN_LOG).where("level = 'ERROR'").count() == 3
    dimensions = (
        tables.TOKENS,
        tables.TOKEN_FEEDS,
        tables.ORACLE_FEEDS,
        tables.POLICY_TOPICS,
    )
    assert [warehouse.read(table).count() for table in dimensions] == [5, 4, 5, 3]
    price_files = list_data_files(warehouse.path(tables.ORACLE_PRICES))

    # With the event logs missing, features must be built from the persisted layers.
    skipped_steps = ["oracle", "swaps", "freezes"]
    report = build_risk_tables(
        with_missing_inputs(ledger, "event_logs"), warehouse, skip=skipped_steps
    )
    assert set(get_non_ok_statuses(report).values()) == {"skipped"}
    assert list_data_files(warehouse.path(tables.ORACLE_PRICES)) == price_files
    assert_same_rows(
        ledger.spark.table("v_prs_crs_features"), expected.table("risk_features")
    )


def test_date_range_rerun_matches_full_build_for_same_dates(
    ledger, warehouse, expected
):
    build_risk_tables(ledger, warehouse)
    period = Period(date(2023, 3, 10), date(2023, 3, 11))
    report = build_risk_tables(replace(ledger, period=period), warehouse)
    assert not get_non_ok_statuses(report)
    filtered_report = report.where(
        "table_name IN ('fact_swaps_raw', 'v_prs_crs_features')"
    )
    for min_ts, max_ts in collect_tuples(filtered_report.select("min_ts", "max_ts")):
        assert (
            utc("2023-03-10") <= min_ts < utc("2023-03-11") < max_ts < utc("2023-03-12")
        )

    all_features = expected.table("risk_features")
    in_period = [
        ts.date() in period.days()
        for ts in all_features["block_timestamp_utc"].to_pylist()
    ]
    assert_same_rows(
        warehouse.read(tables.RISK_FEATURES).drop("date"),
        all_features.filter(in_period),
    )


def test_check_window_reports_mismatched_rows_and_isolates_output(ledger, warehouse):
    full_df = materialize(ledger.features.where("token = 'alder'"))
    dropped_row, changed_row = full_df.where(
        DEPEG_DAYS.contains("block_timestamp_utc")
    ).take(2)
    is_dropped, is_changed = (
        f"tx_hash = '{r.tx_hash}' AND log_index = {r.log_index}"
        for r in (dropped_row, changed_row)
    )
    flipped_flag = F.expr(f"freeze_event_risk != ({is_changed})")
    modified_df = full_df.where(f"NOT ({is_dropped})").withColumn(
        "freeze_event_risk", flipped_flag
    )

    result = check_window(ledger, warehouse, "alder", DEPEG_DAYS, modified_df)
    assert not result.passed and not warehouse.exists(tables.RISK_FEATURES)
    assert sorted(row.build for row in result.differences.collect()) == [
        "full",
        "window",
        "window",
    ]
    assert sum(row.differing_rows for row in result.report.collect()) == 2


def test_backfill_resumes_and_clears_only_target_partitions(ledger, warehouse):
    table, steps = tables.SWAP_LOGS, ["swaps"]
    early_period = Period(date(2023, 1, 1), date(2023, 3, 9))
    late_period = DEPEG_DAYS
    backfill(ledger, warehouse, [early_period], steps)
    early_files = list_data_files(warehouse.path(table))
    backfill(ledger, warehouse, [early_period, late_period], steps)
    all_files = list_data_files(warehouse.path(table))
    assert (
        early_files
        and early_files < all_files
        and not warehouse.exists(tables.FREEZE_EVENTS)
    )

    with pytest.raises(AnalysisException):
        backfill(
            with_missing_inputs(ledger, "event_logs"),
            warehouse,
            [late_period],
            steps,
            redo=True,
        )
    assert list_data_files(warehouse.path(table)) == all_files

    backfill(
        ledger.with_inputs(event_logs=ledger.logs.limit(0)),
        warehouse,
        [late_period],
        steps,
        redo=True,
    )
    assert warehouse.read_period(table, late_period).isEmpty()
    assert early_files <= list_data_files(warehouse.path(table))


def test_price_rebuild_warns_when_feed_has_no_prices(ledger, warehouse):
    counts = rebuild_price_history(ledger, warehouse)
    warnings = warehouse.read(tables.RUN_LOG).where("level = 'WARNING'").collect()
    assert counts["alder_usd"] > 0 and counts["slate_usd"] == 0
    assert len(warnings) == list(counts.values()).count(0)


def test_build_fails_when_blocks_are_missing(ledger, warehouse):
    with pytest.raises(AnalysisException):
        build_risk_tables(with_missing_inputs(ledger, "chain_blocks"), warehouse)
    assert not warehouse.exists(tables.FREEZE_EVENTS)


def test_skipping_unknown_step_raises(ledger, warehouse):
    with pytest.raises(ValueError, match="blocks"):
        build_risk_tables(ledger, warehouse, skip=["blocks"])
