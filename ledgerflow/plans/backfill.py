"""Backfill the raw log layer in date slices that can be loaded or reprocessed independently."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.times import Period
from ledgerflow.ledger import Ledger
from ledgerflow.operators.actions import run_concurrently
from ledgerflow.operators.frames import create_literal_df, union_all
from ledgerflow.plans.run_log import RunLog
from ledgerflow.sources import tables
from ledgerflow.sources.scratch import materialize, scratch_scope
from ledgerflow.sources.warehouse import Table, Warehouse, get_affected_partitions


class _Extract(NamedTuple):
    source: str
    emitter: str
    rows: Callable[[Ledger], DataFrame]


_EXTRACTS = {
    tables.ORACLE_UPDATE_LOGS: _Extract(
        "oracle",
        "feed_address",
        lambda ledger: ledger.extract_price_updates(ledger.blocks),
    ),
    tables.ORACLE_LOGS: _Extract(
        "oracle", "feed_address", lambda ledger: ledger.oracle_logs
    ),
    tables.SWAP_LOGS: _Extract(
        "swaps", "pool_address", lambda ledger: ledger.swap_logs
    ),
    tables.FREEZE_EVENTS: _Extract(
        "freezes", "token", lambda ledger: ledger.extract_freeze_events(ledger.blocks)
    ),
}
SOURCES = tuple(dict.fromkeys(extract.source for extract in _EXTRACTS.values()))


def _backfill_slice(
    ledger: Ledger, warehouse: Warehouse, target_tables: Sequence[Table]
) -> None:
    """Overwrite the date partitions in the ledger's period.

    All extracts are materialized before any table is written.
    """
    ledger = ledger.with_logs_of(
        {_EXTRACTS[table].source for table in target_tables}, ledger.period
    )

    def extract(table: Table) -> DataFrame:
        return materialize(table.conform(_EXTRACTS[table].rows(ledger)))

    def write(table: Table, df: DataFrame) -> None:
        existing_days = warehouse.stored_days(table, ledger.period)
        warehouse.replace_partitions(table, df)
        if existing_days:
            warehouse.empty_partitions(
                table, set(existing_days).difference(get_affected_partitions(table, df))
            )

    extracts = run_concurrently(
        ledger.spark, (partial(extract, table) for table in target_tables)
    )
    run_concurrently(
        ledger.spark, (partial(write, *args) for args in zip(target_tables, extracts))
    )


def backfill(
    ledger: Ledger,
    warehouse: Warehouse,
    slices: Sequence[Period],
    sources: Collection[str] = SOURCES,
    redo: bool = False,
) -> None:
    """Load the slices in order, overwriting only each slice's date partitions.

    Slices recorded as completed are skipped so that an interrupted run can resume. Set ``redo``
    to reprocess them.
    """
    if unknown_sources := set(sources) - set(SOURCES):
        raise ValueError(
            f"cannot load {sorted(unknown_sources)}; the sources are {list(SOURCES)}"
        )
    load_history = warehouse.read_or_empty(tables.BACKFILLED_SLICES).collect()
    completed_slices = (
        set()
        if redo
        else {(row.table_name, row.first_day, row.last_day) for row in load_history}
    )
    last_load_no = max((row.load_no for row in load_history), default=0)

    with RunLog(warehouse, "backfill") as log:
        for slice_no, period in enumerate(slices, 1):
            pending_tables = [
                table
                for table, extract in _EXTRACTS.items()
                if extract.source in sources
                and (table.name, period.start, period.end) not in completed_slices
            ]
            if not pending_tables:
                continue
            with scratch_scope(ledger.spark):
                _backfill_slice(
                    replace(ledger, period=period), warehouse, pending_tables
                )
            history_rows = [
                (t.name, slice_no, period.start, period.end, last_load_no + slice_no)
                for t in pending_tables
            ]
            history_df = create_literal_df(
                ledger.spark, history_rows, tables.BACKFILLED_SLICES.schema
            )
            warehouse.append(tables.BACKFILLED_SLICES, history_df.coalesce(1))
            log.note(f"loaded {period.start} through {period.end}")


def describe_raw_layer(warehouse: Warehouse, period: Period) -> DataFrame:
    """Return the row count, block range and last loaded slice per table, date and emitter."""
    load_history = (
        warehouse.read_or_empty(tables.BACKFILLED_SLICES)
        .orderBy(F.desc("load_no"))
        .collect()
    )

    def describe_table(table: Table) -> DataFrame:
        slices_newest_first = (
            F.when(F.col("date").between(row.first_day, row.last_day), row.slice_no)
            for row in load_history
            if row.table_name == table.name
        )
        return (
            warehouse.read_partitions(table, warehouse.stored_days(table, period))
            .groupBy(
                F.lit(table.name).alias("table_name"),
                "date",
                F.lower(_EXTRACTS[table].emitter).alias("emitter"),
                F.coalesce(*slices_newest_first, F.lit(None))
                .cast("bigint")
                .alias("slice_no"),
            )
            .agg(
                F.expr("count(*) AS row_count"),
                F.expr("min(block_number) AS min_block"),
                F.expr("max(block_number) AS max_block"),
            )
        )

    return union_all(map(describe_table, _EXTRACTS))
