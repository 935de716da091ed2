"""Tests for the SQL query guard and for reclustering date partitions after appends."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import ParseException

from ledgerflow import Ledger, Period, Warehouse
from ledgerflow.plans.queries import sql_guarded_run
from ledgerflow.plans.recluster import recluster
from ledgerflow.plans.sql_guard import run_guarded
from ledgerflow.sources import tables
from tests.support.comparison import assert_same_rows
from tests.support.rows import (
    address,
    list_data_files,
    transfer,
    collect_tuples,
    utc,
    write_ledger,
)

FRIDAY = date(2023, 3, 10)
SATURDAY = date(2023, 3, 11)


@pytest.fixture(scope="module")
def published(spark, awkward_dir, tmp_path_factory):
    ledger = Ledger(spark, awkward_dir)
    warehouse = Warehouse(spark.newSession(), str(tmp_path_factory.mktemp("published")))
    warehouse.replace_all(
        {tables.DAILY_FLOWS: ledger.daily_flows, tables.BLOCKS: ledger.blocks}
    )
    return warehouse


@pytest.mark.parametrize(
    ("rest", "status"),
    [
        ("WHERE date = '2023-03-10'", "ok"),
        (
            "WHERE date IN ('2023-03-10', '2023-03-12') OR date = '2023-01-01' AND tx_count > 1",
            "ok",
        ),
        ("WHERE '2023-03-01' <= date AND DATE < date_add('2023-03-01', 30)", "ok"),
        ("a JOIN daily_flows b USING (date) WHERE a.date = '2023-03-10'", "ok"),
        ("WHERE date >= '2023-03-10'", "no_date_range"),
        ("WHERE date >= '2023-03-10' AND '2023-03-01' < date", "no_date_range"),
        ("WHERE date NOT BETWEEN '2023-03-10' AND '2023-03-11'", "no_date_range"),
        ("WHERE tx_count BETWEEN 1 AND 2 -- date = '2023-03-10'", "no_date_range"),
        (
            "WHERE date = '2023-03-10' AND 1 < (SELECT max(tx_count) FROM daily_flows)",
            "no_date_range",
        ),
    ],
)
def test_every_date_partitioned_scan_requires_bounded_date_range(
    published, rest, status
):
    result = run_guarded(published, f"SELECT count(*) FROM daily_flows {rest}")
    assert (result.status, result.rows is not None) == (status, status == "ok")


def test_scan_estimate_matches_partition_size_and_limit_is_inclusive(published):
    files = Path(published.path(tables.DAILY_FLOWS)).glob(f"date={FRIDAY}/part-*")
    size = sum(file.stat().st_size for file in files)
    statement = (
        f"SELECT raise_error('never run') FROM daily_flows WHERE date = '{FRIDAY}'"
    )
    results = [
        run_guarded(published, statement, limit, dry_run=True)
        for limit in (size, size - 1)
    ]
    assert [result.status for result in results] == ["estimated", "over_limit"]
    assert {(result.estimated_bytes, result.rows) for result in results} == {
        (size, None)
    }


def test_guard_rejects_non_query_statements(published):
    with pytest.raises(ParseException):
        run_guarded(published, "INSERT OVERWRITE daily_flows SELECT * FROM daily_flows")


def test_sql_block_lookup_on_column_uses_equi_join(
    published, awkward_dir, expected, capsys
):
    readings = f"parquet.`{awkward_dir}/pool_readings.parquet`"
    statement = f"SELECT reading_id, block_at_or_before(observed_at) AS block_number FROM {readings}"
    result_df = run_guarded(published, statement).rows
    result_df.explain()
    assert "NestedLoop" not in capsys.readouterr().out
    assert_same_rows(
        result_df, expected.table("block_at_or_before").select(result_df.columns)
    )


def test_guarded_queries_on_populated_and_empty_tables(
    spark, awkward_dir, expected, tmp_path
):
    expected.table("daily_flows")
    transfer_count, flow_count, block_number = (
        expected.query(sql)[0][0].as_py()
        for sql in (
            "SELECT count(*) FROM classified_by_file"
            " WHERE date BETWEEN '2023-03-10' AND '2023-03-14'",
            "SELECT count(*) FROM daily_flows WHERE date BETWEEN '2023-03-10' AND '2023-03-14'",
            "SELECT block_number FROM chain_blocks WHERE block_timestamp <= '2023-03-11 00:00:00Z'"
            " ORDER BY block_timestamp DESC, block_number DESC",
        )
    )
    not_executed = [("no_date_range", None)] * 3 + [("estimated", None)]
    for data_dir, expected_results in {
        awkward_dir: [
            ("ok", transfer_count),
            ("ok", flow_count),
            ("ok", block_number),
            *not_executed,
            ("over_limit", None),
        ],
        write_ledger(tmp_path): [
            ("ok", 0),
            ("ok", 0),
            ("ok", None),
            *not_executed,
            ("ok", 0),
        ],
    }.items():
        assert (
            collect_tuples(sql_guarded_run(spark, data_dir).select("status", "result"))
            == expected_results
        )


def test_recluster_preserves_rows_and_is_idempotent(
    spark, warehouse, tmp_path, monkeypatch
):
    table = tables.CLASSIFIED_TRANSFERS
    days = ["2023-03-10"] * 10 + ["2023-03-11"] * 50
    raw_rows = [
        transfer(n, ts=utc(day), from_addr=address(n * 7 % 13 + 1))
        for n, day in enumerate(days)
    ]
    raw_rows += [raw_rows[0], transfer(99, ts=utc("2023-03-12"))]
    classified_df = Ledger(
        spark, write_ledger(tmp_path / "inputs", raw_transfers=raw_rows)
    ).classified
    for bucket in range(2):
        warehouse.append(
            table, classified_df.where(f"pmod(hash(tx_hash), 2) = {bucket}")
        )
    original_rows = warehouse.read(table).toArrow()
    sunday_files = {
        file for file in list_data_files(warehouse.path(table)) if "03-12" in file
    }

    def raise_interrupted(*_args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "_overwrite_partitions", raise_interrupted)
        recluster(warehouse, table, Period(FRIDAY, FRIDAY), max_rows=20)
    assert [recluster(warehouse, table, max_rows=20) for _ in range(2)] == [
        [SATURDAY],
        [],
    ]

    assert_same_rows(warehouse.read(table), original_rows)
    files = list_data_files(warehouse.path(table))
    assert sunday_files < files and sum(str(FRIDAY) in file for file in files) == 1
    for file in files:
        senders = pq.read_table(Path(warehouse.path(table), file))[
            "from_addr"
        ].to_pylist()
        assert senders == sorted(senders) and len(senders) <= 20
