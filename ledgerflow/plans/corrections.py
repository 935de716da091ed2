"""Correct published data for late-arriving files, newly configured tokens and label changes.

Each job writes only the affected dates, is idempotent, and can be rerun after an interruption.
Stages in the same warehouse are updated too, so that the next load stays consistent.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.names import safe_folder_name
from ledgerflow.functions.times import Period, utc_date
from ledgerflow.ledger import Ledger
from ledgerflow.operators.actions import run_concurrently
from ledgerflow.operators.lookup import lookup_join
from ledgerflow.operators.sizing import fits_in_memory, sized
from ledgerflow.plans import flows
from ledgerflow.plans.deliveries import register_files, get_file_versions
from ledgerflow.sources import tables
from ledgerflow.sources.scratch import materialize, scratch_scope
from ledgerflow.sources.transfer_files import RAW_COLUMNS, read_transfer_batch_strict
from ledgerflow.sources.warehouse import Table, Warehouse, get_affected_partitions
from ledgerflow.transfers.classify import classify
from ledgerflow.transfers.flows import FLOW_KEY, sum_daily_flows
from ledgerflow.transfers.identity import TRANSFER_KEY
from ledgerflow.transfers.labels import label_transfers
from ledgerflow.transfers.standardize import get_quarantined_rows

_PUBLISHED_TRANSFER_TABLES = (
    tables.STANDARDIZED_TRANSFERS,
    tables.CLASSIFIED_TRANSFERS,
)
_LABEL_DERIVED_COLUMNS = ("from_type", "to_type", "category", "direction")


def _distinct_key_structs(units: DataFrame) -> DataFrame:
    """Return the distinct merge keys, wrapped in structs for null-safe comparison."""
    return sized(units.select(F.struct(*units.columns).alias("unit")).distinct())


def _join_on_merge_key(df: DataFrame, listed: DataFrame, how: str) -> DataFrame:
    merge_key = F.struct(*listed.schema["unit"].dataType.names).alias("unit")
    return lookup_join(df.select("*", merge_key), listed, ["unit"], how).drop("unit")


def _optional_isin(column: str, values: Sequence[str] | None) -> Column:
    """Build an IN predicate that allows file skipping. Match all rows if ``values`` is None."""
    return F.lit(True) if values is None else F.col(column).isin(*values)


@dataclass(frozen=True)
class _MergeScope:
    """The files or individual transfers that a correction merges into each table.

    ``keys`` holds their merge keys and ``groups`` their distinct files and tokens. ``near`` is a
    pre-filter satisfied by every existing row in scope.
    """

    keys: DataFrame
    groups: DataFrame
    near: Column


def _build_merge_scope(
    keys: DataFrame, token_addresses: Sequence[str] | None = None
) -> _MergeScope:
    return _MergeScope(
        keys,
        _distinct_key_structs(keys.drop(*TRANSFER_KEY)),
        _optional_isin("token_address", token_addresses),
    )


def _upsert(
    warehouse: Warehouse,
    table: Table,
    rows: DataFrame,
    units: _MergeScope,
    partitions: Sequence,
) -> None:
    """Upsert ``rows`` into ``partitions``, replacing all rows with a merge key in ``units``.

    If all keys are new, the rows are appended. If the same transfers are already stored, nothing
    is written, even if their labels differ. Partitions are rewritten only when the existing data
    is incomplete or has been corrected.
    """
    warehouse.recover(table)
    rows = table.conform(rows)
    existing = warehouse.read_partitions(table, partitions)
    # Files and tokens have low cardinality, so use them to prune most rows before shuffling by key.
    merge_keys = units.groups
    matched = _join_on_merge_key(existing.where(units.near), merge_keys, "left_semi")
    is_insert_only = matched.isEmpty()
    if not is_insert_only and set(TRANSFER_KEY).intersection(units.keys.columns):
        merge_keys = _distinct_key_structs(units.keys)
        matched = _join_on_merge_key(matched, merge_keys, "left_semi")
        is_insert_only = matched.isEmpty()
    if is_insert_only:
        warehouse.append(table, rows)
        return

    def merge_rows(target: DataFrame) -> DataFrame:
        return _join_on_merge_key(target, merge_keys, "left_anti").unionByName(rows)

    signed_rows = matched.selectExpr("*", "-1 AS sign").union(rows.selectExpr("*", "1"))
    count_deltas = signed_rows.groupBy("source_file", *RAW_COLUMNS).agg(
        F.sum("sign").alias("rows")
    )
    if not count_deltas.where("rows != 0").isEmpty():
        non_empty_partitions = get_affected_partitions(table, merge_rows(existing))
        warehouse.empty_partitions(
            table, set(partitions).difference(non_empty_partitions)
        )
        warehouse.rewrite(table, merge_rows, non_empty_partitions)


def _upsert_published(
    warehouse: Warehouse,
    classified: DataFrame,
    units: _MergeScope,
    days: Sequence[date],
) -> None:
    target_tables = {
        tables.CLASSIFIED_TRANSFERS,
        *filter(warehouse.exists, _PUBLISHED_TRANSFER_TABLES),
    }
    upserts = (
        partial(_upsert, warehouse, table, classified, units, days)
        for table in target_tables
    )
    run_concurrently(warehouse.spark, upserts)
    transfers = warehouse.read_partitions(tables.CLASSIFIED_TRANSFERS, days)
    totals = materialize(sum_daily_flows(transfers))
    empty_days = set(days).difference(
        get_affected_partitions(tables.DAILY_FLOWS, totals)
    )
    warehouse.empty_partitions(tables.DAILY_FLOWS, empty_days)
    warehouse.replace_partitions(tables.DAILY_FLOWS, totals)


def _get_date_partitions(transfers: DataFrame) -> list[date]:
    return get_affected_partitions(
        tables.DAILY_FLOWS, transfers.select(utc_date("ts").alias("date"))
    )


def _get_file_partitions(transfers: DataFrame) -> list[str]:
    partition_values = transfers.select(
        safe_folder_name("source_file").alias("source_file")
    )
    return get_affected_partitions(tables.CLASSIFIED_STAGE, partition_values)


def _recompute_daily_flows(
    warehouse: Warehouse, days: Sequence[date], symbols: Sequence[str] | None = None
) -> None:
    """Recompute a batch run's daily flows for ``days`` from its classified stage.

    If ``symbols`` is given, flows for other tokens are left unchanged.
    """
    if days:
        token_filter = _optional_isin("token", symbols)
        staged = warehouse.read(tables.CLASSIFIED_STAGE).where(
            Period(days[0], days[-1]).contains("ts") & token_filter
        )
        totals = sum_daily_flows(staged.where(utc_date("ts").isin(days)))
        is_unaffected = F.col("date").isNotNull() & ~(
            F.col("date").isin(days) & token_filter
        )
        warehouse.rewrite(
            tables.FLOWS_STAGE,
            lambda existing: existing.where(is_unaffected).unionByName(totals),
        )


def merge_late_rows(ledger: Ledger, warehouse: Warehouse, raw: DataFrame) -> list[date]:
    """Merge the raw rows of complete new or corrected files, and return the affected dates."""
    with scratch_scope(ledger.spark):
        classified = materialize(ledger.classify_raw(raw))
        files = sized(raw.select("source_file").distinct())
        existing = warehouse.read_partitions(
            tables.CLASSIFIED_STAGE, _get_file_partitions(files)
        )
        days = _get_date_partitions(
            classified.select("ts").union(existing.select("ts"))
        )
        _upsert_published(warehouse, classified, _build_merge_scope(files), days)
        if flows.is_incremental(warehouse):
            flows.upsert_files(ledger, warehouse, raw)
        elif warehouse.exists(tables.CLASSIFIED_STAGE):
            with warehouse.changing(*flows.OUTPUTS):
                flows.stage_files(ledger, warehouse, raw)
                _recompute_daily_flows(warehouse, days)
    return days


def merge_late_files(ledger: Ledger, warehouse: Warehouse, pattern: str) -> list[date]:
    """Run ``merge_late_rows`` on matching files, which may be registered under other paths."""
    hashes = read_transfer_batch_strict(ledger.spark, pattern).hashes
    raw = register_files(
        warehouse, hashes, get_file_versions(ledger.spark, list(hashes))
    )
    return merge_late_rows(ledger, warehouse, raw)


def _recount(manifest: DataFrame, still_quarantined: DataFrame) -> DataFrame:
    counts_by_file = still_quarantined.groupBy(
        F.col("source_file").alias("folder")
    ).count()
    quarantined_count = F.coalesce("count", F.lit(0))
    valid_count = F.col("row_count") - quarantined_count
    status = F.when(valid_count > 0, "ok").otherwise("failed")
    return manifest.join(
        counts_by_file, safe_folder_name("source_file") == F.col("folder"), "left"
    ).withColumns(
        {
            "quarantined_rows": quarantined_count,
            "good_rows": valid_count,
            "status": status,
        }
    )


def retry_quarantine(ledger: Ledger, warehouse: Warehouse) -> int:
    """Publish quarantined transfers whose token is now configured, and return their count.

    Reads the quarantine table rather than the source files. Rows are removed from quarantine only
    after all other tables have been updated.
    """
    with scratch_scope(ledger.spark):
        quarantined = warehouse.read_or_empty(tables.QUARANTINE_STAGE)
        recovered = materialize(ledger.classify_raw(quarantined))
        recovered_count, addresses, symbols = recovered.agg(
            F.count("*"), F.collect_set("token_address"), F.collect_set("token")
        ).first()
        if not recovered_count:
            return 0
        keys = recovered.select("source_file", *TRANSFER_KEY, "token_address")
        scope = _build_merge_scope(keys, addresses)
        days = _get_date_partitions(recovered)
        file_partitions = _get_file_partitions(scope.groups.select("unit.source_file"))
        if warehouse.exists(tables.CLASSIFIED_TRANSFERS):
            _upsert_published(warehouse, recovered, scope, days)

        still_quarantined = get_quarantined_rows(quarantined, ledger.tokens)
        stages = list(filter(warehouse.exists, flows.TRANSFER_STAGES))
        # After an interrupted job, the staged flows may be stale for any token.
        flows_in_sync = all(
            map(warehouse.is_complete, (tables.CLASSIFIED_STAGE, tables.FLOWS_STAGE))
        )
        with warehouse.changing(*stages):
            upserts = (
                partial(_upsert, warehouse, stage, recovered, scope, file_partitions)
                for stage in stages
            )
            run_concurrently(ledger.spark, upserts)
            warehouse.rewrite(
                tables.RUN_MANIFEST,
                lambda manifest: _recount(manifest, still_quarantined),
            )
            if flows.is_incremental(warehouse):
                file_transfers = warehouse.read_partitions(
                    tables.CLASSIFIED_STAGE, file_partitions
                )
                flows.record_file_flows(warehouse, file_transfers)
                flows.refresh_totals(warehouse)
            elif warehouse.exists(tables.FLOWS_STAGE):
                _recompute_daily_flows(
                    warehouse, days, symbols if flows_in_sync else None
                )
        warehouse.replace(tables.QUARANTINE_STAGE, still_quarantined)
    return recovered_count


def _build_restatement(
    before: DataFrame, after: DataFrame, changes: DataFrame
) -> DataFrame:
    reclassified = changes.where(
        "(category, direction) != (old.category, old.direction)"
    )
    metric_dfs = (
        before.selectExpr(
            *FLOW_KEY,
            "tx_count AS tx_count_before",
            "total_amount AS total_amount_before"
        ),
        after,
        reclassified.selectExpr(*FLOW_KEY, "transfers AS rows_in"),
        reclassified.selectExpr(
            "date",
            "chain",
            "token",
            "old.category",
            "old.direction",
            "transfers AS rows_out",
        ),
    )
    metrics = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    sums = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in metrics.drop(*FLOW_KEY).columns
    )
    return metrics.groupBy(*FLOW_KEY).agg(*sums)


def restate_labels(ledger: Ledger, warehouse: Warehouse) -> DataFrame:
    """Apply the ledger's labels to all published transfers without rereading the raw files.

    Returns one row per daily flow group with its metrics before and after, and the number of
    transfers reclassified into it (``rows_in``) and out of it (``rows_out``).
    """
    table = tables.CLASSIFIED_TRANSFERS

    def relabel_transfers(transfers: DataFrame) -> DataFrame:
        unlabeled = transfers.withColumn("old", F.struct(*_LABEL_DERIVED_COLUMNS)).drop(
            *_LABEL_DERIVED_COLUMNS
        )
        return classify(label_transfers(unlabeled, ledger.address_types))

    warehouse.recover(table)
    is_changed = "NOT (from_type <=> old.from_type AND to_type <=> old.to_type)"
    changes = materialize(
        relabel_transfers(warehouse.read(table))
        .where(is_changed)
        .groupBy(*FLOW_KEY, F.struct("old.category", "old.direction").alias("old"))
        .agg(F.count("*").alias("transfers"))
    )
    days = get_affected_partitions(table, changes)
    restated = relabel_transfers(warehouse.read_partitions(table, days))
    if fits_in_memory(ledger.address_types, ["address"]):
        # The broadcast join preserves the layout: no shuffle and no change to clustering columns.
        target_table = table.already_arranged()
    else:
        target_table, restated = table, materialize(restated)
    before = warehouse.read(tables.DAILY_FLOWS)
    totals = materialize(sum_daily_flows(restated))
    after = before.where(~F.col("date").isin(days)).unionByName(totals)
    report = materialize(_build_restatement(before, after, changes))

    # Write the transfers last, because a rerun uses them to detect which dates are still pending.
    if days and warehouse.is_complete(tables.CLASSIFIED_STAGE):
        flows.relabel(ledger, warehouse)
    warehouse.replace_partitions(tables.DAILY_FLOWS, totals)
    warehouse.rewrite(target_table, lambda _: restated, days)
    return report
