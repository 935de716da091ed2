"""End-to-end tests for the command-line interface."""

import shlex

import pytest

from ledgerflow.cli import main
from ledgerflow.sources import tables
from tests.support.comparison import assert_same_rows
from tests.support.rows import (
    AGGREGATORS,
    ALDER,
    address,
    to_arrow_table,
    data,
    topic,
    transfer,
    utc,
    write_file,
)

STUDY_PERIOD_ARGS = "--start 2023-01-01 --end 2025-12-31"


@pytest.fixture
def run(awkward_dir, warehouse, capsys):
    def run_command(command: str, expected_exit_code: int = 0) -> str:
        path_args = ["--inputs", awkward_dir, "--warehouse", warehouse.root]
        assert main([*shlex.split(command), *path_args]) == expected_exit_code
        return capsys.readouterr().out

    return run_command


def test_queries_can_be_listed_shown_and_written(run, spark, expected, tmp_path):
    assert "swaps_usd" in run("queries")
    assert "swap_count" in run("query top_pools")
    run(f"query feed_gaps --output {tmp_path}/gaps")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/gaps"), expected.table("feed_gaps")
    )
    with pytest.raises(SystemExit, match="no query"):
        run("query nonsense")


def test_ingests_raw_files_and_publishes_tables(
    run, warehouse, awkward_dir, expected, tmp_path
):
    raw_path = f"{awkward_dir}/raw_transfers.parquet"
    run(f"flows {raw_path}")
    assert "rows_lost" in run(f"check {raw_path}")
    run("publish")
    assert_same_rows(warehouse.read(tables.DAILY_FLOWS), expected.table("daily_flows"))

    write_file(
        tmp_path / "late.parquet", to_arrow_table("raw_transfers", [transfer(77_000)])
    )
    assert run(f"merge-late {tmp_path}/late.parquet") == "reloaded: 2023-03-10\n"
    assert run("recluster classified_transfers") == "rewritten: 2023-03-10\n"
    assert run("retry-quarantine") == "recovered: 0\n"
    assert "rows_in" in run("restate-labels")
    assert "2023-03-10" in run("read daily_flows --start 2023-03-10 --end 2023-03-10")
    with pytest.raises(SystemExit, match="needs --start"):
        run("read daily_flows")


def test_builds_training_set_from_risk_tables(run, warehouse, expected):
    assert "failed" in run(
        "risk-build --input pool_configs=absent.parquet", expected_exit_code=1
    )
    run("training-set alder --category DEX_SWAP --months-back 12 --run-time 2024-03-01")
    assert_same_rows(
        warehouse.read(tables.TRAINING_SET), expected.table("training_extract")
    )


def test_sql_command_queries_views_over_warehouse_tables(
    run, spark, awkward_dir, expected, tmp_path
):
    for command in (
        f"flows {awkward_dir}/raw_transfers.parquet",
        "publish",
        "whitelist",
    ):
        run(command)
    run("risk-build --published --input raw_transfers=absent.parquet")
    for view, definition in {
        "view_swaps_stable": "swaps_stable_pools",
        "view_swaps_usd": "swaps_usd",
        "view_freeze_timeline": "freeze_timeline",
        "view_freeze_policy_timeline": "freeze_policy_timeline",
        "view_freeze_snapshot": "freeze_snapshot",
        "v_prs_crs_features": "risk_features",
    }.items():
        assert "no_date_range" in run(
            f"sql 'SELECT * FROM {view}'", expected_exit_code=1
        )
        run(
            f"sql 'SELECT * FROM {view}' {STUDY_PERIOD_ARGS} --output {tmp_path}/{view}"
        )
        output_df = spark.read.parquet(f"{tmp_path}/{view}").drop("date")
        assert_same_rows(output_df, expected.table(definition))

    (tmp_path / "count.sql").write_text("SELECT count(*) FROM dim_tokens")
    assert run(f"sql @{tmp_path}/count.sql --dry-run").startswith("estimated: ")
    assert "differing_rows" in run(
        "check-window alder --start 2023-03-11 --end 2023-03-11"
    )


def test_stream_has_no_end_date_by_default(run, warehouse, tmp_path):
    price_log = (
        topic(1),
        0,
        9,
        utc("2026-07-01"),
        AGGREGATORS[0],
        [topic(2)],
        data(10**8),
    )
    write_file(
        tmp_path / "logs" / "one.parquet", to_arrow_table("event_logs", [price_log])
    )
    run(f"stream latest-prices {tmp_path}/logs")
    assert warehouse.read(tables.LATEST_PRICES).first()[:2] == ("alder_usd", 1)


def test_trained_model_scores_later_dates(run):
    run("train freeze")
    assert "score" in run("score freeze --since 2023-03-12")
    assert "contribution" in run("score freeze --explain")


@pytest.mark.parametrize(
    ("line", "table"),
    [
        ("export", tables.TRANSFER_EXPORT),
        ("whitelist", tables.POOL_WHITELIST),
        ("proxy-timeline --start 2023-01-01 --end 2023-03-01", tables.PROXY_TIMELINE),
        ("standardize {inbox}/*.parquet --strict", tables.STANDARDIZED_STAGE),
        ("incremental {inbox}/*.parquet --limit 5", tables.RUN_MANIFEST),
        ("estimate {inbox}/*.parquet", tables.ACTIVITY_SKETCHES),
        ("stream daily-flows {inbox}/*.parquet", tables.STREAMED_DAILY_FLOWS),
        ("csv {inbox}/*.csv", tables.CSV_TRANSFERS),
        ("sanctions sdn={inbox}/one.csv --collected-at 2023-03-01", tables.SANCTIONS),
    ],
)
def test_command_populates_output_table(run, warehouse, tmp_path, line, table):
    write_file(tmp_path / "one.parquet", to_arrow_table("raw_transfers", [transfer(1)]))
    (tmp_path / "one.csv").write_text(
        f"ts,tx_hash,token_address,from,to,amount_raw,block\n,0x1,{ALDER},{address(1)},,5,7\n"
    )
    run(line.format(inbox=tmp_path))
    assert not warehouse.read(table).isEmpty()
