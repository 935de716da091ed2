"""Test input readers, scratch storage and the warehouse."""

from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerflow import Ledger, Period, Warehouse
from ledgerflow.operators.frames import create_literal_df
from ledgerflow.sources.files import list_files, create_files_df, read_lines
from ledgerflow.sources.filesystem import ManagedFolder
from ledgerflow.sources.scratch import (
    lasting_scratch,
    materialize,
    scratch_path,
    scratch_scope,
)
from ledgerflow.sources.transfer_files import read_all_transfers, read_transfer_files
from ledgerflow.sources.warehouse import Table
from ledgerflow.transfers.csv_files import validate_csv_files
from tests.support.rows import (
    ALDER,
    to_arrow_table,
    list_data_files,
    transfer,
    collect_tuples,
    utc,
    write_file,
)

MONDAY = date(2023, 3, 6)
TUESDAY = date(2023, 3, 7)
NOTES = Table("notes", "k string, v int, date date", ("date",), ("k",))


def notes(warehouse: Warehouse, *records: tuple):
    return create_literal_df(warehouse.spark, records, NOTES.schema)


def test_reference_tables_load_from_csv_with_any_column_order(spark, tmp_path):
    (tmp_path / "address_labels.csv").write_text('label,memo,address\n"A, B",x,0xAB\n')
    (tmp_path / "token_configs.csv").write_text(
        f"symbol,decimals,token_address,is_stable,can_freeze\nalder,6,{ALDER},true,false\n"
    )
    ledger = Ledger(spark, str(tmp_path))
    assert collect_tuples(ledger.address_types) == [("0xab", "A, B")]
    assert collect_tuples(ledger.tokens) == [
        (ALDER, "alder", None, 6, None, True, False)
    ]


@pytest.mark.parametrize("name", ["labels.csv", "labels.parquet"])
def test_labels_require_address_and_label_columns(spark, tmp_path, name):
    (tmp_path / "labels.csv").write_text("address,type\n0xab,CEX\n")
    write_file(
        tmp_path / "labels.parquet", pa.table({"address": ["0xab"], "type": ["CEX"]})
    )
    ledger = Ledger(
        spark, str(tmp_path), paths={"address_labels": str(tmp_path / name)}
    )
    with pytest.raises(ValueError, match="missing columns .*: label"):
        ledger.labels.count()


def test_transfer_files_are_fully_loaded_or_rejected(spark, tmp_path):
    table = to_arrow_table("raw_transfers", [transfer(n) for n in range(50)])
    aliased_table = table.rename_columns({"from_addr": "from", "block_number": "block"})
    write_file(tmp_path / "good [1] 100%.parquet", table)
    write_file(
        tmp_path / "day=1" / "good [1] 100%.parquet",
        aliased_table.drop_columns("log_index"),
    )
    write_file(tmp_path / "no_rows.parquet", table.slice(0, 0))
    null_receiver_table = to_arrow_table("raw_transfers", [transfer(1, to_addr=None)])
    write_file(tmp_path / "nulls.parquet", null_receiver_table)
    write_file(tmp_path / "lacking.parquet", table.drop_columns(["ts", "amount_raw"]))
    write_file(
        tmp_path / "wrong_type.parquet", table.set_column(2, "ts", [["noon"] * 50])
    )
    # The next three files are deliberately corrupted for the test.
    (tmp_path / "junk.parquet").write_text("not Parquet")
    (tmp_path / "zero_bytes.parquet").touch()
    pq.write_table(table, tmp_path / "torn.parquet", row_group_size=25)
    last_chunk = pq.read_metadata(tmp_path / "torn.parquet").row_group(1).column(1)
    with open(tmp_path / "torn.parquet", "r+b") as file:
        file.seek(last_chunk.dictionary_page_offset)
        file.write(b"\xff" * last_chunk.total_compressed_size)

    files = list_files(spark, str(tmp_path))
    result = read_transfer_files(spark, files)

    reasons = {Path(uri).stem: reason for uri, reason in result.failures.items()}
    assert reasons.pop("lacking") == "missing columns: ts, amount_raw"
    assert set(reasons) == {"junk", "zero_bytes", "torn", "wrong_type"}
    assert all(reason.startswith("unreadable") for reason in reasons.values())
    populated_df = result.rows.where("from_addr IS NOT NULL AND block_number = 100")
    assert dict(collect_tuples(populated_df.groupBy("source_file").count())) == {
        name: 50 if "good" in uri else 1
        for uri, name in collect_tuples(create_files_df(spark, files))
        if Path(uri).name.startswith(("good", "nulls"))
    }
    with pytest.raises(ValueError, match="missing columns: ts, amount_raw"):
        read_all_transfers(spark, f"{tmp_path}/lack*.parquet")


def test_read_lines_preserves_line_numbers_across_file_splits(either_spark, tmp_path):
    (tmp_path / "long.csv").write_text("".join(f"line {n}\r\n" for n in range(1, 301)))
    either_spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        lines = collect_tuples(
            read_lines(either_spark, str(tmp_path)).drop("file_name")
        )
    finally:
        either_spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(lines) == [(n, f"line {n}") for n in range(1, 301)]


def test_csv_validation_reports_empty_file(ledger, tmp_path):
    (tmp_path / "empty.csv").touch()
    lines = read_lines(ledger.spark, str(tmp_path))
    (result,) = validate_csv_files(lines, ledger.tokens).collect()
    assert (result.status, result.row_count) == ("missing_columns", 0)


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    with scratch_scope(spark):
        scoped_file = get_first_input_file(materialize(spark.range(3)))
        with lasting_scratch():
            retained_file = get_first_input_file(materialize(spark.range(3)))
        assert scoped_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert retained_file.exists()
    assert not scoped_file.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context))


def test_managed_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(tmp_path))


def test_warehouse_rejects_writes_to_non_empty_unmanaged_directory(spark, tmp_path):
    existing_file = tmp_path / NOTES.name / "precious.txt"
    existing_file.parent.mkdir()
    existing_file.touch()
    warehouse = Warehouse(spark, str(tmp_path))
    with pytest.raises(FileExistsError, match="neither empty nor a warehouse"):
        warehouse.replace(NOTES, notes(warehouse))
    assert existing_file.exists()


def test_csv_table_round_trip_is_lossless(warehouse):
    table = Table("texts", "text string, ts timestamp, amount double")
    texts = [None, "", " padded ", 'a "b", c', "two\nlines", "back\\slash", "확인"]
    records = [(text, utc("2023-03-12 02:30:00.000001"), 1e70 / 3) for text in texts]
    stored_df = replace(warehouse, file_format="csv").store(
        table, create_literal_df(warehouse.spark, records, table.schema)
    )
    assert set(collect_tuples(stored_df)) == set(records)


def test_read_period_requires_date_range_and_prunes_partitions(warehouse):
    warehouse.replace(NOTES, notes(warehouse, ("a", 1, MONDAY), ("b", 2, TUESDAY)))
    period_df = warehouse.read_period(NOTES, Period(TUESDAY, date(2023, 3, 31)))
    assert collect_tuples(period_df) == [("b", 2, TUESDAY)]
    assert all(f"date={TUESDAY}" in file for file in period_df.inputFiles())
    assert warehouse.read_period(
        NOTES, Period(date(2020, 1, 1), date(2020, 1, 2))
    ).isEmpty()
    with pytest.raises(ValueError, match="requires a date range"):
        warehouse.read_period(NOTES, None)


def test_upsert_replaces_by_key_and_preserves_other_partitions(warehouse):
    initial_df = notes(
        warehouse, ("a", 1, MONDAY), ("b", 2, TUESDAY), (None, 3, TUESDAY)
    )
    warehouse.upsert(NOTES, initial_df, ["k"])
    monday_files = {
        file for file in list_data_files(warehouse.path(NOTES)) if str(MONDAY) in file
    }
    warehouse.upsert(
        NOTES, notes(warehouse, (None, 4, TUESDAY), ("c", 5, TUESDAY)), ["k"]
    )
    assert sorted(row.v for row in warehouse.read(NOTES).collect()) == [1, 2, 4, 5]
    assert monday_files < list_data_files(warehouse.path(NOTES))


def test_upsert_recovers_from_interrupted_overwrite_without_data_loss(
    warehouse, monkeypatch
):
    warehouse.upsert(NOTES, notes(warehouse, ("a", 1, MONDAY)), ["k"])

    def truncate_and_fail(self, table, _df):
        notes(warehouse).write.parquet(
            self.path(table), "overwrite", partitionBy="date"
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "_overwrite_partitions", truncate_and_fail)
        warehouse.upsert(NOTES, notes(warehouse, ("b", 2, MONDAY)), ["k"])
    warehouse.upsert(NOTES, notes(warehouse, ("c", 3, MONDAY)), ["k"])
    assert sorted(row.k for row in warehouse.read(NOTES).collect()) == ["a", "b", "c"]


def test_skewed_date_partition_is_written_as_multiple_sorted_files(
    large_spark, tmp_path
):
    warehouse = Warehouse(large_spark, str(tmp_path))
    df = large_spark.range(4000, numPartitions=16).selectExpr(
        "IF(id % 5 > 0, 'hot', string(hash(id))) AS k",
        "0 AS v",
        f"DATE '{MONDAY}' AS date",
    )
    warehouse.replace(NOTES, df)
    keys_per_file = [
        pq.read_table(path)["k"].to_pylist() for path in tmp_path.rglob("part-*")
    ]
    assert all(keys == sorted(keys) for keys in keys_per_file)
    assert max(map(len, keys_per_file)) < 2000


def test_write_rejects_dataframe_with_missing_column(warehouse):
    with pytest.raises(ValueError, match="notes: v"):
        warehouse.replace(NOTES, notes(warehouse).drop("v"))
