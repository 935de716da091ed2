"""End-to-end tests for the transfer pipeline, including failure recovery and idempotency."""

import logging
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerflow import Ledger, Warehouse
from ledgerflow.operators.frames import create_literal_df
from ledgerflow.plans import checks, corrections, flows, publish
from ledgerflow.quality.queries import transfer_validity_check
from ledgerflow.sources import tables
from ledgerflow.sources.inputs import INPUT_SCHEMAS
from ledgerflow.sources.transfer_files import read_all_transfers
from ledgerflow.transfers.standardize import STANDARD_COLUMNS
from tests.support import rows
from tests.support.rows import (
    STRAY,
    to_arrow_table,
    list_data_files,
    transfer,
    collect_tuples,
    utc,
    write_file,
)

FRIDAY = date(2023, 3, 10)
SATURDAY = date(2023, 3, 11)

# Transaction 1 spans files "a" and "b"; its transfer in "b" is duplicated.
TRANSFERS_BY_FILE = {
    "a": [
        transfer(1),
        transfer(2, ts=utc("2023-03-11")),
        transfer(3, token_address=STRAY),
    ],
    "b": [transfer(1, log_index=1), transfer(1, log_index=1)],
    "c": [transfer(4, ts=utc("2023-03-11"))],
}


def deliver(directory: Path, name: str, records: list[dict]) -> None:
    write_file(directory / f"{name}.parquet", to_arrow_table("raw_transfers", records))


@pytest.fixture
def inbox(tmp_path: Path) -> Path:
    for name, records in TRANSFERS_BY_FILE.items():
        deliver(tmp_path / "inbox", name, records)
    return tmp_path / "inbox"


def read_daily_totals(
    warehouse: Warehouse, table=tables.FLOWS_STAGE
) -> dict[date, tuple[int, float]]:
    return {
        r.date: (r.tx_count, r.total_amount) for r in warehouse.read(table).collect()
    }


def read_published_amounts(warehouse: Warehouse) -> dict[date, float]:
    """Return the total amount per date, asserting that all three published tables match."""
    by_table = {name: {} for name in publish.PUBLISHED_TABLES}
    for row in publish.compute_daily_totals(warehouse).collect():
        by_table[row.table_name][row.date] = row.total_amount
    first, *others = by_table.values()
    assert others == [first, first]
    return first


def republish_and_read_amounts(warehouse: Warehouse) -> dict[date, float]:
    publish.publish(warehouse, publish.read_stored_outputs(warehouse))
    return read_published_amounts(warehouse)


def failed_files(warehouse: Warehouse) -> set[str]:
    return {
        Path(row.file).stem for row in warehouse.read(tables.FAILED_FILES).collect()
    }


def with_exchange_label(ledger: Ledger) -> Ledger:
    """Return a ledger whose only label marks the default recipient as an exchange."""
    labels = create_literal_df(
        ledger.spark, [(rows.address(2), "CEX")], "address string, label string"
    )
    return ledger.with_inputs(address_labels=labels)


def stop(*_arguments):
    raise InterruptedError


def test_standardize_writes_standard_schema_and_quarantines_invalid_rows(
    ledger, warehouse, inbox
):
    flows.standardize_files(ledger, warehouse, f"{inbox}/*.parquet")
    files = list(Path(warehouse.path(tables.STANDARDIZED_STAGE)).rglob("part-*"))
    assert [tuple(pq.read_schema(file).names) for file in files] == [
        STANDARD_COLUMNS
    ] * 3
    (rejected,) = warehouse.read(tables.QUARANTINE_STAGE).collect()
    assert (rejected.token_address, rejected.reason) == (STRAY, "unknown_token")
    assert rejected.source_file.startswith("a.parquet")

    flows.relabel(ledger, warehouse)
    assert read_daily_totals(warehouse) == {FRIDAY: (1, 3.0), SATURDAY: (2, 2.0)}


def test_strict_standardize_fails_on_unknown_token(ledger, warehouse, inbox):
    flows.standardize_files(ledger, warehouse, f"{inbox}/b.parquet", strict=True)
    with pytest.raises(Exception, match=f"unknown decimals of {STRAY}"):
        flows.standardize_files(ledger, warehouse, f"{inbox}/a.parquet", strict=True)
    assert warehouse.read(tables.STANDARDIZED_STAGE).count() == 2


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_batch_run_skips_corrupt_file(ledger, warehouse, inbox, file_format):
    warehouse = replace(warehouse, file_format=file_format)
    (inbox / "broken.parquet").write_text("made-up damage")
    flows.run_flows(ledger, warehouse, str(inbox))
    assert read_daily_totals(warehouse) == {FRIDAY: (1, 3.0), SATURDAY: (2, 2.0)}
    assert failed_files(warehouse) == {"broken"}
    (warning,) = warehouse.read(tables.RUN_LOG).where("level = 'WARNING'").collect()
    assert "broken.parquet" in warning.message

    trial_warehouse = flows.run_flows(ledger, warehouse, str(inbox), first_files=1)
    assert read_daily_totals(trial_warehouse) == {FRIDAY: (1, 1.0), SATURDAY: (1, 1.0)}
    assert trial_warehouse.read(tables.CLASSIFIED_STAGE).count() == 2
    assert publish.read_stored_outputs(warehouse)["classified_transfers"].count() == 5


def test_glob_without_readable_files_fails_without_writing_flows(
    ledger, warehouse, inbox
):
    with pytest.raises(FileNotFoundError):
        flows.run_flows(ledger, warehouse, f"{inbox}/*.orc")
    (inbox / "broken.orc").write_text("made-up damage")
    with pytest.raises(ValueError, match="outputs are kept"):
        flows.run_flows(ledger, warehouse, f"{inbox}/*.orc")
    assert not warehouse.exists(tables.FLOWS_STAGE)


def test_incremental_runs_count_each_file_once(ledger, warehouse, inbox, monkeypatch):
    flows.run_incremental_flows(ledger, warehouse, str(inbox), file_limit=1)
    assert read_daily_totals(warehouse) == {FRIDAY: (1, 1.0), SATURDAY: (1, 1.0)}
    first_run_files = list_data_files(warehouse.path(tables.CLASSIFIED_STAGE))

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(flows, "record_in_manifest", stop)
        flows.run_incremental_flows(ledger, warehouse, str(inbox))
    assert read_daily_totals(warehouse) == {FRIDAY: (1, 1.0), SATURDAY: (1, 1.0)}
    with pytest.raises(ValueError, match="no complete output"):
        publish.publish(warehouse, publish.read_stored_outputs(warehouse))

    flows.run_incremental_flows(ledger, warehouse, str(inbox), files_per_step=1)
    all_files = list_data_files(warehouse.path(tables.CLASSIFIED_STAGE))
    assert first_run_files < all_files and len(all_files) == 3

    flows.run_incremental_flows(ledger, warehouse, str(inbox))
    assert read_daily_totals(warehouse) == {FRIDAY: (2, 3.0), SATURDAY: (2, 2.0)}
    assert list_data_files(warehouse.path(tables.CLASSIFIED_STAGE)) == all_files

    flows.run_incremental_flows(ledger, warehouse, f"{inbox}/c.parquet", reset=True)
    assert read_daily_totals(warehouse) == {SATURDAY: (1, 1.0)}
    assert republish_and_read_amounts(warehouse) == {SATURDAY: 1.0}


def test_deduplicates_symlinks_and_reloads_corrected_files(
    ledger, warehouse, inbox, tmp_path
):
    (tmp_path / "mirror").symlink_to(inbox)
    for input_dir in (inbox, tmp_path / "mirror"):
        flows.run_incremental_flows(ledger, warehouse, str(input_dir))
        assert read_daily_totals(warehouse) == {FRIDAY: (2, 3.0), SATURDAY: (2, 2.0)}

    deliver(inbox, "a", [transfer(2, ts=utc("2023-03-11"), amount_raw="5000000")])
    flows.run_incremental_flows(ledger, warehouse, str(tmp_path / "mirror"))
    assert republish_and_read_amounts(warehouse) == {FRIDAY: 2.0, SATURDAY: 6.0}
    assert warehouse.read(tables.RUN_MANIFEST).count() == 3
    assert warehouse.read(tables.QUARANTINE_STAGE).isEmpty()


def test_stage_failure_preserves_existing_outputs(
    ledger, warehouse, inbox, monkeypatch
):
    flows.run_flows(ledger, warehouse, f"{inbox}/a.parquet")
    classify = flows.classify
    fail_expr = "IF(log_index = 1, raise_error('made-up failure'), true)"
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up failure"
    ):
        patch.setattr(flows, "classify", lambda df: classify(df).where(fail_expr))
        flows.run_flows(ledger, warehouse, str(inbox))
    assert republish_and_read_amounts(warehouse) == {FRIDAY: 1.0, SATURDAY: 1.0}

    flows.run_flows(ledger, warehouse, str(inbox))
    outputs = publish.read_stored_outputs(warehouse)
    failing_outputs = {
        "classified_transfers": outputs["classified_transfers"].where(fail_expr)
    }
    with pytest.raises(Exception, match="made-up failure"):
        publish.publish(warehouse, outputs | failing_outputs)
    assert read_published_amounts(warehouse) == {FRIDAY: 1.0, SATURDAY: 1.0}
    assert republish_and_read_amounts(warehouse) == {FRIDAY: 3.0, SATURDAY: 2.0}


def test_failed_files_are_recorded_and_retried_after_new_files(
    ledger, warehouse, tmp_path
):
    inbox = tmp_path / "inbox"
    deliver(inbox, "b_unknown", [transfer(1, token_address=STRAY)])
    (inbox / "a_broken.parquet").write_text("made-up damage")
    flows.run_incremental_flows(ledger, warehouse, str(inbox))
    assert (failed_files(warehouse), read_daily_totals(warehouse)) == (
        {"a_broken", "b_unknown"},
        {},
    )

    deliver(inbox, "c_new", [transfer(2)])
    deliver(inbox, "a_broken", [transfer(3)])
    flows.run_incremental_flows(ledger, warehouse, str(inbox), file_limit=2)
    assert (failed_files(warehouse), read_daily_totals(warehouse)) == (
        {"b_unknown"},
        {FRIDAY: (2, 2.0)},
    )


def test_incremental_load_supports_arbitrary_source_file_names(
    spark, warehouse, tmp_path
):
    names = [
        "",
        " ",
        "a/b=c%20*",
        "확인",
        "확정",
        "007",
        "7",
        "x" * 300,
        "__HIVE_DEFAULT_PARTITION__",
    ]
    raw_rows = [
        transfer(1, log_index=n, source_file=name) for n, name in enumerate(names)
    ]
    ledger = Ledger(spark, rows.write_ledger(tmp_path, raw_transfers=raw_rows))
    for _ in range(2):
        flows.load_incremental(ledger, warehouse, ledger.raw_transfers)
        assert read_daily_totals(warehouse) == {FRIDAY: (len(names), len(names))}
    assert len(list_data_files(warehouse.path(tables.CLASSIFIED_STAGE))) == len(names)


def test_content_hash_detects_changes_and_ignores_row_order(spark, warehouse, tmp_path):
    row_a = transfer(1, from_addr=None)
    row_b = transfer(2)
    contents = {
        "original": [row_a, row_b],
        "reordered": [row_b, row_a],
        "changed": [row_a, row_b | {"amount_raw": "1"}],
        "moved": [row_a | {"from_addr": row_a["to_addr"], "to_addr": None}, row_b],
        "repeated": [row_a, row_b, row_b, row_b],
    }
    raw_rows = [
        row | {"source_file": name}
        for name, records in contents.items()
        for row in records
    ]
    ledger = Ledger(spark, rows.write_ledger(tmp_path, raw_transfers=raw_rows))

    def upsert_and_read_hashes(raw_df):
        flows.record_in_manifest(ledger, warehouse, raw_df)
        return collect_tuples(
            warehouse.read(tables.RUN_MANIFEST).select("source_file", "content_hash")
        )

    hashes = dict(upsert_and_read_hashes(ledger.raw_transfers))
    assert hashes["original"] == hashes["reordered"]
    assert len(set(hashes.values())) == 4

    deduped_df = ledger.raw_transfers.where("source_file = 'repeated'").distinct()
    assert sorted(upsert_and_read_hashes(deduped_df)) == sorted(
        (hashes | {"repeated": hashes["original"]}).items()
    )


def test_checks_detect_dropped_rows_and_missing_flows(ledger, warehouse, inbox, caplog):
    flows.standardize_files(ledger, warehouse, str(inbox))
    classified_df = ledger.classify_raw(read_all_transfers(ledger.spark, str(inbox)))
    warehouse.replace(tables.CLASSIFIED_STAGE, classified_df)
    warehouse.replace(tables.LABELED_STAGE, classified_df.limit(1))
    with caplog.at_level(logging.WARNING):
        reports = checks.check_outputs(warehouse, str(inbox), sample_files=1)
    assert "daily_flows is missing" in caplog.text
    rows_lost_by_stage = dict(
        reports["stage counts"].select("stage", "rows_lost").collect()
    )
    assert rows_lost_by_stage == {"raw": 0, "std": 1, "labeled": 5, "classified": 1}
    for stage in reports["stored outputs"].collect():
        assert stage.stored_bytes > 0 and "ts" in stage.columns
    assert collect_tuples(reports["reconciliation"]) == [(2, 0, 2, 0)]


def test_checks_detect_columns_missing_from_file_schema(ledger, warehouse, inbox):
    stage_df = ledger.standardize_raw(
        read_all_transfers(ledger.spark, str(inbox))
    ).drop("to_addr")
    stage_df.write.partitionBy("source_file").parquet(
        warehouse.path(tables.STANDARDIZED_STAGE)
    )
    reports = checks.check_outputs(warehouse, str(inbox))
    (summary,) = reports["stored outputs"].collect()
    assert "to_addr" not in summary.columns and summary.missing_columns == ["to_addr"]
    assert collect_tuples(reports["columns"].where("is_missing")) == [
        ("to_addr", True, None)
    ]


def test_validity_check_reports_missing_columns_and_nulls(spark, tmp_path, caplog):
    data_dir = rows.write_ledger(tmp_path)
    raw_table = to_arrow_table(
        "raw_transfers", [transfer(1), transfer(2, from_addr=None)]
    )
    write_file(tmp_path / "raw_transfers.parquet", raw_table.drop_columns("to_addr"))
    with caplog.at_level(logging.INFO, "ledgerflow"):
        transfer_validity_check(spark, data_dir)
    assert "parquet transfers lack the columns ['to_addr']" in caplog.text
    assert "'from_addr': 0.5" in caplog.text


def test_publish_fails_fast_and_supports_table_selection(ledger, warehouse, inbox):
    flows.standardize_files(ledger, warehouse, str(inbox))
    outputs = publish.read_stored_outputs(warehouse)
    with pytest.raises(ValueError, match="classified_transfers, daily_flows"):
        publish.publish(warehouse, outputs)
    assert not warehouse.exists(tables.STANDARDIZED_TRANSFERS)

    publish.publish(warehouse, outputs, ["std_token_transfers"])
    assert sorted(collect_tuples(publish.compute_daily_totals(warehouse))) == [
        ("std_token_transfers", FRIDAY, 3, 3.0),
        ("std_token_transfers", SATURDAY, 2, 2.0),
    ]


def test_published_transfers_are_clustered_within_date_partitions(ledger, warehouse):
    table = tables.CLASSIFIED_TRANSFERS
    publish.publish(warehouse, {table.name: ledger.classified}, [table.name])
    files = list(Path(warehouse.path(table)).glob("date=*/part-*"))
    assert files
    for file in files:
        keys = (
            pq.read_table(file, columns=list(table.cluster_by)).drop_null().to_pylist()
        )
        assert keys == sorted(keys, key=lambda key: tuple(key.values()))


def test_late_file_merge_is_idempotent_and_rewrites_only_affected_partitions(
    ledger, warehouse, inbox, monkeypatch
):
    flows.run_flows(ledger, warehouse, f"{inbox}/[ac].parquet")
    publish.publish(warehouse, publish.read_stored_outputs(warehouse))
    saturday_files = {
        file for file in list_data_files(warehouse.root) if str(SATURDAY) in file
    }
    late_df = read_all_transfers(ledger.spark, f"{inbox}/b.parquet")

    # Simulate a partial merge: write one of the two duplicate rows, then fail before updating flows.
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "replace_partitions", stop)
        corrections.merge_late_rows(ledger, warehouse, late_df.limit(1))
    (inbox.parent / "mirror").symlink_to(inbox)
    for merge_ledger, input_dir in (
        (ledger, inbox),
        (with_exchange_label(ledger), inbox.parent / "mirror"),
    ):
        assert corrections.merge_late_files(
            merge_ledger, warehouse, f"{input_dir}/b.parquet"
        ) == [FRIDAY]
        assert read_daily_totals(warehouse, tables.DAILY_FLOWS) == {
            FRIDAY: (1, 3.0),
            SATURDAY: (2, 2.0),
        }
    assert warehouse.read(tables.CLASSIFIED_TRANSFERS).count() == 5
    assert {
        file for file in list_data_files(warehouse.root) if str(SATURDAY) in file
    } == saturday_files
    assert (
        read_published_amounts(warehouse)
        == republish_and_read_amounts(warehouse)
        == {FRIDAY: 3.0, SATURDAY: 2.0}
    )


def test_corrected_file_replaces_its_rows_and_can_empty_a_partition(
    ledger, warehouse, inbox
):
    flows.run_flows(ledger, warehouse, f"{inbox}/[ac].parquet")
    publish.publish(warehouse, publish.read_stored_outputs(warehouse))
    deliver(inbox, "a", [transfer(1, ts=utc("2023-03-11"), amount_raw="7000000")])
    affected_dates = corrections.merge_late_files(
        ledger, warehouse, f"{inbox}/a.parquet"
    )
    assert affected_dates == [FRIDAY, SATURDAY]
    assert (
        read_published_amounts(warehouse)
        == republish_and_read_amounts(warehouse)
        == {SATURDAY: 8.0}
    )


@pytest.mark.parametrize("run", [flows.run_flows, flows.run_incremental_flows])
def test_quarantined_rows_are_reprocessed_once_token_is_configured(
    ledger, warehouse, inbox, monkeypatch, run
):
    deliver(
        inbox,
        "d",
        [transfer(n, token_address=rows.address(n)) for n in (8, int(STRAY, 16))] * 2,
    )
    run(ledger, warehouse, str(inbox))
    publish.publish(warehouse, publish.read_stored_outputs(warehouse))
    token_config = (STRAY, "stray", None, 5, None, False, False)
    tokens = ledger.tokens.union(
        create_literal_df(ledger.spark, [token_config], INPUT_SCHEMAS["token_configs"])
    )
    updated_ledger = ledger.with_inputs(token_configs=tokens)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(corrections, "_recount", stop)
        corrections.retry_quarantine(updated_ledger, warehouse)
    assert [
        corrections.retry_quarantine(updated_ledger, warehouse) for _ in range(2)
    ] == [3, 0]
    assert (
        read_published_amounts(warehouse)
        == republish_and_read_amounts(warehouse)
        == {FRIDAY: 33.0, SATURDAY: 2.0}
    )
    assert warehouse.read(tables.QUARANTINE_STAGE).count() == 2
    if run is flows.run_incremental_flows:
        manifest = warehouse.read(tables.RUN_MANIFEST).orderBy("source_file")
        assert collect_tuples(manifest.select("good_rows", "quarantined_rows")) == [
            (3, 0),
            (2, 0),
            (1, 0),
            (2, 2),
        ]


def test_label_restatement_rewrites_only_affected_partitions(ledger, warehouse, inbox):
    deliver(inbox, "c", [transfer(4, ts=utc("2023-03-11"), to_addr=rows.address(3))])
    flows.run_flows(
        ledger.with_inputs(address_labels=ledger.labels.limit(0)),
        warehouse,
        f"{inbox}/[bc]*",
    )
    publish.publish(warehouse, publish.read_stored_outputs(warehouse))
    saturday_files = {
        file for file in list_data_files(warehouse.root) if str(SATURDAY) in file
    }

    report = corrections.restate_labels(with_exchange_label(ledger), warehouse)
    assert sorted(collect_tuples(report.drop("chain", "token", "category"))) == [
        (FRIDAY, "CEX_IN", 0, 0.0, 1, 2.0, 2, 0),
        (FRIDAY, "P2P", 1, 2.0, 0, 0.0, 0, 2),
        (SATURDAY, "P2P", 1, 1.0, 1, 1.0, 0, 0),
    ]
    assert {
        file for file in list_data_files(warehouse.root) if str(SATURDAY) in file
    } == saturday_files
    for table in (tables.DAILY_FLOWS, tables.FLOWS_STAGE):
        directions = warehouse.read(table).select("date", "direction")
        assert sorted(collect_tuples(directions)) == [
            (FRIDAY, "CEX_IN"),
            (SATURDAY, "P2P"),
        ]
    rerun_report = corrections.restate_labels(with_exchange_label(ledger), warehouse)
    assert rerun_report.where("rows_in + rows_out > 0").isEmpty()


def test_export_overwrites_previous_export(spark, warehouse, tmp_path):
    for name, records in TRANSFERS_BY_FILE.items():
        ledger = Ledger(
            spark, rows.write_ledger(tmp_path / name, raw_transfers=records)
        )
        publish.export_transfers(ledger, warehouse)
    (file,) = list_data_files(warehouse.path(tables.TRANSFER_EXPORT))
    assert file.startswith(f"chain=eth/token=alder/date={SATURDAY}/")
