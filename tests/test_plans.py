"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F

from ledgerflow import Ledger
from ledgerflow.catalog import get_all_queries
from ledgerflow.functions.times import DEPEG_DAYS
from ledgerflow.risk.features import select_training_rows
from ledgerflow.sources import tables
from tests.support.rows import transfer, utc, write_ledger

QUERIES = get_all_queries()


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    def explain(name: str) -> str:
        QUERIES[name](spark, awkward_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "risk_scores",
        "swaps_usd",
        "blacklisted_at_block",
        "same_block_freezes",
        "freeze_window_activity",
        "outflow_velocity",
        "nearest_block",
        "feeds_as_of_day",
        "missing_flow_combinations",
        "alert_lead_times",
        "routing_obfuscation",
    ],
)
def test_plan_avoids_cartesian_joins_nested_loops_and_python_udfs(plan_of, name):
    assert not re.search("Cartesian|NestedLoop|Python", plan_of(name))


def test_date_range_filter_is_pushed_down(plan_of):
    pushed_filters = re.findall(
        r"PushedFilters: \[(.*)\]", plan_of("top_oracle_topics")
    )
    assert any("LessThan(block_timestamp" in filters for filters in pushed_filters)


def test_unused_columns_are_pruned_despite_deduplication(plan_of):
    assert not any(
        "data:" in schema for schema in re.findall("ReadSchema.*", plan_of("top_pools"))
    )
    assert "amount_raw" not in plan_of("peg_hourly_signals")


def test_unused_joins_to_large_label_table_are_eliminated(
    large_spark, awkward_dir, capsys
):
    classified = Ledger(large_spark, awkward_dir).classified
    for column, expected_joins in {"direction": 2, "to_type": 1, "ts": 0}.items():
        classified.select(column).explain()
        assert capsys.readouterr().out.count("SortMergeJoin") == expected_joins


def get_plan_filters(df, capsys, filter_type="PushedFilters") -> str:
    df.explain("formatted")
    return " ".join(re.findall(rf"{filter_type}: \[(.*)\]", capsys.readouterr().out))


def test_time_filter_is_pushed_through_salted_joins(large_spark, awkward_dir, capsys):
    ledger = Ledger(large_spark, awkward_dir)
    for filtered_df in (
        select_training_rows(
            ledger.classified, "alder", utc("2023-03-10"), "DEX_SWAP", ts="ts"
        ),
        ledger.features.where(DEPEG_DAYS.contains("block_timestamp_utc")),
    ):
        filtered_df.explain()
        assert "_salt" in capsys.readouterr().out
        assert "GreaterThanOrEqual(ts,2023-03-" in get_plan_filters(filtered_df, capsys)


def test_duplicate_transfers_in_one_file_are_spread_across_partitions(
    large_spark, tmp_path
):
    ledger = Ledger(
        large_spark, write_ledger(tmp_path, raw_transfers=[transfer(1)] * 400)
    )
    labels_df = large_spark.range(1).selectExpr(
        f"'{transfer(1)['to_addr']}' AS address", "'CEX' AS label"
    )
    labeled_df = ledger.with_inputs(address_labels=labels_df).labeled
    partition_counts = (
        labeled_df.groupBy(F.spark_partition_id()).agg(F.count("to_type")).collect()
    )
    assert max(row_count for _, row_count in partition_counts) < 200


def test_training_set_read_prunes_date_partitions(ledger, warehouse, capsys):
    warehouse.replace(tables.RISK_FEATURES, ledger.features)
    for time_filter in (DEPEG_DAYS, utc("2023-03-10 06:00")):
        training_df = select_training_rows(
            warehouse.read(tables.RISK_FEATURES), "alder", time_filter
        )
        assert ">= 2023-03-10" in get_plan_filters(
            training_df, capsys, "PartitionFilters"
        )


def test_log_extracts_push_down_block_range(large_spark, awkward_dir, capsys):
    ledger = Ledger(large_spark, awkward_dir, DEPEG_DAYS)
    for extract in (
        ledger.extract_price_updates,
        ledger.extract_swap_logs,
        ledger.extract_freeze_events,
    ):
        pushed_filters = get_plan_filters(extract(ledger.blocks), capsys)
        assert "GreaterThanOrEqual(block_number" in pushed_filters
        assert "LessThanOrEqual(block_number" in pushed_filters
