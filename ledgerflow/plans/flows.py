"""Batch and incremental pipelines from raw transfer files to daily flows.

Each stage is partitioned by source file and derived from the previous stored stage. A batch run
overwrites all stages at once; an incremental run overwrites only the partitions of its files.
"""

import logging
from collections.abc import Mapping
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.names import safe_folder_name
from ledgerflow.ledger import Ledger
from ledgerflow.operators.actions import run_concurrently
from ledgerflow.operators.compact import pack_hex, while_packed
from ledgerflow.operators.frames import create_literal_df
from ledgerflow.operators.lookup import lookup_join
from ledgerflow.operators.sizing import fits_in_memory, is_small, sized
from ledgerflow.plans.deliveries import (
    build_seen_file_records,
    register_files,
    find_unchanged_files,
    get_file_versions,
)
from ledgerflow.plans.run_log import RunLog
from ledgerflow.quality.transfers import describe_files
from ledgerflow.sources import tables
from ledgerflow.sources.files import list_files, require_files
from ledgerflow.sources.scratch import scratch_scope
from ledgerflow.sources.transfer_files import read_all_transfers, read_transfer_files
from ledgerflow.sources.warehouse import Load, Table, Warehouse
from ledgerflow.transfers.classify import classify
from ledgerflow.transfers.flows import merge_file_flows, sum_daily_flows
from ledgerflow.transfers.labels import label_transfers
from ledgerflow.transfers.standardize import get_quarantined_rows, standardize

# The incremental run commits its progress and refreshes the totals after this many files.
FILES_PER_BATCH = 10_000
TRIAL = "trial"

TRANSFER_STAGES = (
    tables.STANDARDIZED_STAGE,
    tables.LABELED_STAGE,
    tables.CLASSIFIED_STAGE,
)
OUTPUTS = (*TRANSFER_STAGES, tables.QUARANTINE_STAGE, tables.FLOWS_STAGE)


def _record_failures(
    warehouse: Warehouse, log: RunLog, failures: Mapping[str, str]
) -> None:
    for file, reason in failures.items():
        log.note(f"failed {file}: {reason}", logging.WARNING)
    failures_df = create_literal_df(
        warehouse.spark, failures.items(), tables.FAILED_FILES.schema
    )
    warehouse.replace(tables.FAILED_FILES, failures_df)


def _build_initial_stages(
    ledger: Ledger, raw: DataFrame, strict: bool = False
) -> dict[Table, DataFrame]:
    return {
        tables.STANDARDIZED_STAGE: standardize(raw, ledger.tokens, strict=strict),
        tables.QUARANTINE_STAGE: get_quarantined_rows(raw, ledger.tokens),
    }


def standardize_files(
    ledger: Ledger, warehouse: Warehouse, pattern: str, strict: bool = False
) -> None:
    """Write the standardized and quarantine stages. Any invalid file fails the run.

    In ``strict`` mode, any row that would be quarantined also fails the run. A failed run leaves
    the existing outputs unchanged.
    """
    warehouse.replace_all(
        _build_initial_stages(ledger, read_all_transfers(ledger.spark, pattern), strict)
    )


def label_by_file(ledger: Ledger, standardized: DataFrame) -> DataFrame:
    """Label transfers, rebalancing by source file if the join requires a shuffle by address."""
    if fits_in_memory(ledger.address_types, ["address"]):
        return label_transfers(standardized, ledger.address_types)
    address_types = ledger.address_types.withColumn("address", pack_hex("address"))
    return while_packed(
        standardized,
        lambda df: label_transfers(df, address_types).hint("rebalance", "source_file"),
    )


def _write_downstream_stages(
    ledger: Ledger, load: Load, standardized: DataFrame
) -> None:
    labeled = label_by_file(ledger, standardized)
    outputs = {tables.LABELED_STAGE: labeled}
    if not is_small(ledger.address_types):
        # The label join is expensive here, so write it first to avoid recomputing it downstream.
        load.write(*outputs.popitem())
        labeled = load.read(tables.LABELED_STAGE)
    classified = classify(labeled)
    load.write_all(
        outputs
        | {
            tables.CLASSIFIED_STAGE: classified,
            tables.FLOWS_STAGE: sum_daily_flows(classified),
        }
    )


def replace_outputs(
    ledger: Ledger,
    warehouse: Warehouse,
    raw: DataFrame,
    seen_files: DataFrame | None = None,
) -> None:
    """Rebuild all stages and the daily flows from ``raw`` in a single all-or-nothing load."""
    metadata_outputs = {tables.SEEN_FILES: seen_files} if seen_files else {}
    if is_incremental(warehouse):
        metadata_outputs |= _build_empty_outputs(
            warehouse, tables.FILE_FLOWS, tables.RUN_MANIFEST
        )
    with warehouse.replacing() as load:
        load.write_all(_build_initial_stages(ledger, raw) | metadata_outputs)
        _write_downstream_stages(ledger, load, load.read(tables.STANDARDIZED_STAGE))


def run_flows(
    ledger: Ledger, warehouse: Warehouse, pattern: str, first_files: int | None = None
) -> Warehouse:
    """Rebuild all stages and the daily flows from the files that match ``pattern``.

    Invalid files are logged, recorded and skipped. Set ``first_files`` for a trial run on the first
    N files, with outputs in a separate location. Returns the warehouse that was written to.
    """
    if first_files is not None:
        warehouse = warehouse.apart(TRIAL)
    with RunLog(warehouse, "flows") as log:
        files = require_files(ledger.spark, pattern)[:first_files]
        log.note(f"reading {len(files)} files from {pattern} into {warehouse.root}")
        batch = read_transfer_files(ledger.spark, files)
        _record_failures(warehouse, log, batch.failures)
        if not batch.hashes:
            raise ValueError(
                f"no file of {pattern} is usable; the stored outputs are kept"
            )
        seen_files = build_seen_file_records(ledger.spark, batch.hashes)
        replace_outputs(ledger, warehouse, batch.rows, seen_files)
    return warehouse


def relabel(ledger: Ledger, warehouse: Warehouse) -> None:
    """Rebuild the downstream stages and the daily flows from the stored standardized stage."""
    with warehouse.replacing() as load:
        _write_downstream_stages(
            ledger, load, warehouse.read(tables.STANDARDIZED_STAGE)
        )
        if is_incremental(warehouse):
            file_flows = sum_daily_flows(
                load.read(tables.CLASSIFIED_STAGE), ["source_file"]
            )
            load.write(tables.FILE_FLOWS, file_flows.withColumn("attempt", F.lit(1)))
            load.write(
                tables.FLOWS_STAGE,
                _aggregate_completed_flows(warehouse, load.read(tables.FILE_FLOWS)),
            )


def record_in_manifest(ledger: Ledger, warehouse: Warehouse, raw: DataFrame) -> None:
    """Upsert one manifest row for each source file in ``raw``."""
    warehouse.upsert(
        tables.RUN_MANIFEST, describe_files(raw, ledger.tokens), ["source_file"]
    )


def is_incremental(warehouse: Warehouse) -> bool:
    """Return whether daily flows are aggregated from per-file flows tracked by the manifest."""
    return (
        warehouse.exists(tables.FILE_FLOWS)
        and not warehouse.read(tables.FILE_FLOWS).isEmpty()
    )


def _read_completed_files(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse.read_or_empty(tables.RUN_MANIFEST)
        .where("status = 'ok'")
        .select("source_file")
    )


def get_completed_source_files(warehouse: Warehouse) -> DataFrame:
    """Return the manifest's completed files as the stages' ``source_file`` partition values."""
    return tables.CLASSIFIED_STAGE.with_derived(_read_completed_files(warehouse))


def _build_empty_outputs(
    warehouse: Warehouse, *target_tables: Table
) -> dict[Table, DataFrame]:
    return {
        table: create_literal_df(warehouse.spark, [], table.schema)
        for table in target_tables
    }


def _aggregate_completed_flows(
    warehouse: Warehouse, file_flows: DataFrame
) -> DataFrame:
    latest_attempts = (
        file_flows.groupBy("source_file")
        .agg(F.max("attempt").alias("attempt"))
        .join(get_completed_source_files(warehouse), "source_file", "left_semi")
    )
    return merge_file_flows(
        lookup_join(file_flows, latest_attempts, latest_attempts.columns, "left_semi")
    )


def refresh_totals(warehouse: Warehouse) -> None:
    """Recompute the daily flow totals from the latest attempt for each completed file."""
    totals = _aggregate_completed_flows(
        warehouse, warehouse.read_or_empty(tables.FILE_FLOWS)
    )
    warehouse.replace(tables.FLOWS_STAGE, totals)


def record_file_flows(warehouse: Warehouse, classified: DataFrame) -> None:
    """Append the flows of complete files as a new attempt that supersedes earlier ones."""
    (last_attempt,) = (
        warehouse.read_or_empty(tables.FILE_FLOWS).agg(F.max("attempt")).first()
    )
    file_flows = sum_daily_flows(classified, ["source_file"])
    attempt = F.lit((last_attempt or 0) + 1)
    warehouse.append(tables.FILE_FLOWS, file_flows.withColumn("attempt", attempt))


def stage_files(ledger: Ledger, warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Overwrite each file's partition in all stages and return the classified transfers.

    ``raw`` must contain complete files.
    """
    stages = _build_initial_stages(ledger, raw)
    standardized = stages[tables.STANDARDIZED_STAGE]
    # Labeling only adds columns, so all three stages can share one scratch table.
    labeled = sized(label_by_file(ledger, standardized))
    stages[tables.STANDARDIZED_STAGE] = labeled.select(standardized.columns)
    stages |= {
        tables.LABELED_STAGE: labeled,
        tables.CLASSIFIED_STAGE: classify(labeled),
    }

    def get_partitions(df: DataFrame) -> set[str]:
        return {
            name
            for (name,) in df.select(safe_folder_name("source_file"))
            .distinct()
            .collect()
        }

    incoming_partitions = (
        get_partitions(raw) if any(map(warehouse.partitions, stages)) else set()
    )

    def write(table: Table, df: DataFrame) -> None:
        if reloaded_partitions := incoming_partitions.intersection(
            warehouse.partitions(table)
        ):
            warehouse.empty_partitions(table, reloaded_partitions - get_partitions(df))
        warehouse.replace_partitions(table, df)

    run_concurrently(ledger.spark, (partial(write, *stage) for stage in stages.items()))
    return stages[tables.CLASSIFIED_STAGE]


def upsert_files(ledger: Ledger, warehouse: Warehouse, raw: DataFrame) -> None:
    """Upsert complete files. A file is committed once it is recorded in the manifest.

    The next attempt supersedes any uncommitted data, so a run can be interrupted at any point.
    """
    with warehouse.changing(*OUTPUTS):
        record_file_flows(warehouse, stage_files(ledger, warehouse, raw))
        record_in_manifest(ledger, warehouse, raw)
        refresh_totals(warehouse)


def load_incremental(ledger: Ledger, warehouse: Warehouse, raw: DataFrame) -> None:
    """Incrementally load a DataFrame of complete files, skipping those already loaded."""
    upsert_files(
        ledger,
        warehouse,
        lookup_join(
            raw, _read_completed_files(warehouse), ["source_file"], "left_anti"
        ),
    )


def run_incremental_flows(
    ledger: Ledger,
    warehouse: Warehouse,
    pattern: str,
    file_limit: int | None = None,
    reset: bool = False,
    files_per_step: int = FILES_PER_BATCH,
) -> None:
    """Incrementally load up to ``file_limit`` new or modified files that match ``pattern``.

    Previously failed files are retried after the new ones. ``reset`` first truncates the stages
    and clears all recorded progress.
    """
    with RunLog(warehouse, "incremental flows") as log:
        if reset:
            log.note("resetting the stages and totals")
            state_tables = (tables.RUN_MANIFEST, tables.FILE_FLOWS, tables.SEEN_FILES)
            warehouse.replace_all(
                _build_empty_outputs(warehouse, *OUTPUTS, *state_tables)
            )
        previous_failures = dict(warehouse.read_or_empty(tables.FAILED_FILES).collect())
        files = list_files(ledger.spark, pattern)
        versions = get_file_versions(ledger.spark, files)
        unprocessed = set(files) - find_unchanged_files(warehouse, versions, "ok")
        pending = sorted(
            unprocessed, key=lambda file: (file in previous_failures, file)
        )
        selected = pending[:file_limit]
        log.note(
            f"{len(files)} files match {pattern}; taking {len(selected)} of {len(pending)} open"
        )

        failures = {
            f: previous_failures[f]
            for f in pending[len(selected) :]
            if f in previous_failures
        }
        for batch_files in batched(selected, files_per_step):
            with scratch_scope(ledger.spark):
                batch = read_transfer_files(ledger.spark, batch_files)
                failures |= batch.failures
                upsert_files(
                    ledger, warehouse, register_files(warehouse, batch.hashes, versions)
                )
            log.note(f"added {len(batch.hashes)} files")
        if not selected:
            with warehouse.changing(*OUTPUTS):
                refresh_totals(warehouse)

        fully_quarantined = find_unchanged_files(
            warehouse, versions, "failed"
        ).intersection(selected)
        failures = (
            dict.fromkeys(fully_quarantined, "no row has a known token") | failures
        )
        _record_failures(warehouse, log, failures)
