"""Load transfers and flows into the date-partitioned tables that analysts query."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.ledger import Ledger
from ledgerflow.operators.frames import union_all
from ledgerflow.operators.lookup import lookup_join
from ledgerflow.operators.sizing import fits_in_memory, is_small, sized
from ledgerflow.plans.flows import get_completed_source_files, is_incremental
from ledgerflow.sources import tables
from ledgerflow.sources.warehouse import Warehouse
from ledgerflow.transfers.flows import sum_daily_flows
from ledgerflow.transfers.standardize import extract_stable_transfers

# Maps each published table to the flow job staging table it is loaded from.
PUBLISHED_TABLE_SOURCES = {
    tables.STANDARDIZED_TRANSFERS: tables.STANDARDIZED_STAGE,
    tables.CLASSIFIED_TRANSFERS: tables.CLASSIFIED_STAGE,
    tables.DAILY_FLOWS: tables.FLOWS_STAGE,
}
PUBLISHED_TABLES = {table.name: table for table in PUBLISHED_TABLE_SOURCES}


def export_transfers(ledger: Ledger, warehouse: Warehouse) -> None:
    """Replace the stablecoin transfer extract and export it partitioned by chain, token and date."""
    extract = extract_stable_transfers(
        ledger.raw_transfers, ledger.tokens, ledger.period.start
    )
    warehouse.replace(
        tables.TRANSFER_EXPORT, warehouse.store(tables.TRANSFER_EXTRACT, extract)
    )


def compute_outputs(ledger: Ledger) -> dict[str, DataFrame]:
    """Compute the outputs to publish directly from the ledger's inputs.

    If labeling requires shuffles, it runs once and is reused across tables and loads. Labeling and
    classification only add columns, so both transfer tables derive from the same rows and loads do
    not need to compare them.
    """
    classified = ledger.classified
    if not fits_in_memory(ledger.address_types, ["address"]):
        classified = sized(classified)
    return {
        tables.STANDARDIZED_TRANSFERS.name: classified.select(
            ledger.standardized.columns
        ),
        tables.CLASSIFIED_TRANSFERS.name: classified,
        tables.DAILY_FLOWS.name: sum_daily_flows(classified),
    }


def read_stored_outputs(staging: Warehouse) -> dict[str, DataFrame]:
    """Read the completed flow job outputs, keyed by published table name.

    For incremental runs, staged transfers are limited to files marked complete in the manifest.
    """
    outputs = {
        table.name: staging.read(stage)
        for table, stage in PUBLISHED_TABLE_SOURCES.items()
        if staging.is_complete(stage)
    }
    if is_incremental(staging):
        completed_files = sized(get_completed_source_files(staging))
        for name in outputs.keys() - {tables.DAILY_FLOWS.name}:
            outputs[name] = lookup_join(
                outputs[name], completed_files, ["source_file"], "left_semi"
            )
    return outputs


def publish(
    warehouse: Warehouse,
    outputs: Mapping[str, DataFrame],
    names: Collection[str] = PUBLISHED_TABLES,
) -> None:
    """Atomically replace the published tables listed in ``names``.

    If an output is missing or incomplete, or a write fails, all tables are left unchanged.
    """
    if missing := [
        name for name in names if name not in outputs or name not in PUBLISHED_TABLES
    ]:
        raise ValueError(
            f"there is no complete output to publish as {', '.join(missing)}"
        )
    dfs = {PUBLISHED_TABLES[name]: outputs[name] for name in names}
    narrow_table = tables.STANDARDIZED_TRANSFERS
    wide_table = tables.CLASSIFIED_TRANSFERS
    if narrow_table not in dfs or wide_table not in dfs or is_small(dfs[narrow_table]):
        warehouse.replace_all(dfs)
        return
    standardized = dfs.pop(narrow_table)
    with warehouse.replacing() as load:
        load.write_all(dfs)
        load.write_like(narrow_table, standardized, wide_table, dfs[wide_table])


def compute_daily_totals(warehouse: Warehouse) -> DataFrame:
    """Return daily row counts and amounts per published table, to help detect duplicate loads."""

    def aggregate_table(name: str) -> DataFrame:
        amount_col = (
            "total_amount" if name == tables.DAILY_FLOWS.name else "amount_norm"
        )
        df = warehouse.read_or_empty(PUBLISHED_TABLES[name])
        return df.groupBy(F.lit(name).alias("table_name"), "date").agg(
            F.count("*").alias("row_count"),
            F.expr(f"coalesce(sum({amount_col}), 0) AS total_amount"),
        )

    return union_all(map(aggregate_table, PUBLISHED_TABLES))
