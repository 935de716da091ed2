"""The end-to-end risk build: dimensions, log extracts, decoded prices and the feature view.

Each layer reads its upstream layers from storage, so an interrupted run can be resumed by skipping
the sources that already completed.
"""

import logging
from collections.abc import Callable, Collection
from dataclasses import replace
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.ledger import Ledger
from ledgerflow.operators.actions import run_concurrently
from ledgerflow.operators.frames import create_literal_df, union_all
from ledgerflow.oracles.prices import decode_prices
from ledgerflow.plans.intake import ingest_sanctions
from ledgerflow.plans.run_log import RunLog
from ledgerflow.quality.transfers import extent
from ledgerflow.risk.features import build_features
from ledgerflow.sources import tables
from ledgerflow.sources.warehouse import Table, Warehouse
from ledgerflow.transfers.labels import address_types

_STEP_ERRORS = (Py4JJavaError, PySparkException, OSError, ValueError)


def _read_table(warehouse: Warehouse, table: Table) -> DataFrame:
    if not warehouse.is_complete(table):
        raise FileNotFoundError(f"{table.name} has not been built in {warehouse.root}")
    return warehouse.read(table)


def _build_dimensions(ledger: Ledger, warehouse: Warehouse) -> None:
    dimensions = {
        tables.BLOCKS: ledger.blocks,
        tables.TOKENS: ledger.tokens,
        tables.TOKEN_FEEDS: ledger.tokens.where("feed_symbol IS NOT NULL"),
        tables.ORACLE_FEEDS: ledger.feeds,
        tables.POLICY_TOPICS: ledger.event_topics.where("policy_action IS NOT NULL"),
    }
    warehouse.replace_all(dimensions)


def _build_oracle(ledger: Ledger, warehouse: Warehouse) -> None:
    extracts = {
        tables.ORACLE_UPDATE_LOGS: ledger.extract_price_updates(
            _read_table(warehouse, tables.BLOCKS)
        ),
        tables.ORACLE_LOGS: replace(ledger, period=ledger.history).oracle_logs,
    }
    warehouse.replace_all(extracts)
    logs = _read_table(warehouse, tables.ORACLE_LOGS)
    feeds = _read_table(warehouse, tables.ORACLE_FEEDS)
    warehouse.replace(tables.ORACLE_PRICES, decode_prices(logs, feeds))


def _build_swaps(ledger: Ledger, warehouse: Warehouse) -> None:
    warehouse.replace(
        tables.SWAP_LOGS,
        ledger.extract_swap_logs(_read_table(warehouse, tables.BLOCKS)),
    )


def _build_freezes(ledger: Ledger, warehouse: Warehouse) -> None:
    history_ledger = replace(ledger, period=ledger.history)
    events = history_ledger.extract_freeze_events(_read_table(warehouse, tables.BLOCKS))
    warehouse.replace(tables.FREEZE_EVENTS, events)


def _build_sanctions(ledger: Ledger, warehouse: Warehouse) -> None:
    ingest_sanctions(warehouse, ledger.sanction_lines)


def _build_view(ledger: Ledger, warehouse: Warehouse, published: bool) -> None:
    if published:
        transfers = warehouse.read_period(tables.CLASSIFIED_TRANSFERS, ledger.period)
        types = None
    else:
        transfers = ledger.standardized
        types = address_types(ledger.labels)
    upstream_tables = (
        tables.SANCTIONS,
        tables.FREEZE_EVENTS,
        tables.ORACLE_PRICES,
        tables.TOKENS,
    )
    upstream_dfs = [_read_table(warehouse, table) for table in upstream_tables]
    features = build_features(transfers, *upstream_dfs, ledger.period, types)
    publish_feature_view(warehouse.store(tables.RISK_FEATURES, features))


SOURCE_BUILDERS: dict[str, Callable[[Ledger, Warehouse], None]] = {
    "oracle": _build_oracle,
    "swaps": _build_swaps,
    "freezes": _build_freezes,
    "sanctions": _build_sanctions,
}
STEPS = (*SOURCE_BUILDERS, "view")
_LOG_SOURCES = ("oracle", "swaps", "freezes")
_VIEW_SOURCES = ("oracle", "freezes", "sanctions")

# Maps each table in the report to the step that builds it.
_REPORTED_TABLES = {
    tables.BLOCKS: "blocks",
    tables.ORACLE_UPDATE_LOGS: "oracle",
    tables.SWAP_LOGS: "swaps",
    tables.FREEZE_EVENTS: "freezes",
    tables.ORACLE_PRICES: "oracle",
    tables.RISK_FEATURES: "view",
}


def publish_feature_view(features: DataFrame) -> DataFrame:
    """Register the features as a temp view in the current session and return them."""
    features.createOrReplaceTempView(tables.RISK_FEATURES.name)
    return features


def _describe_table(warehouse: Warehouse, table: Table, status: str) -> DataFrame:
    is_complete = warehouse.is_complete(table)
    df = (
        warehouse.read(table)
        if is_complete
        else create_literal_df(warehouse.spark, [], table.schema)
    )
    return df.agg(
        F.lit(table.name).alias("table_name"),
        F.lit(status).alias("status"),
        F.count("*").alias("row_count"),
        *extent("block_timestamp_utc"),
    )


def build_risk_tables(
    ledger: Ledger,
    warehouse: Warehouse,
    skip: Collection[str] = (),
    published: bool = False,
) -> DataFrame:
    """Build all layers for the ledger's period, except the ``STEPS`` named in ``skip``.

    A failed dimension build aborts the run. A failed source is logged and the others continue; the
    view also fails if it depends on that source. Returns one row per main table, with its status
    (``ok``, ``failed`` or ``skipped``) and summary statistics of the stored data.

    Prices and freezes cover the ledger's full history because the features need them for lookback.
    With ``published``, the view reads the published classified transfers instead of the raw ones.
    """
    if unknown := set(skip) - set(STEPS):
        raise ValueError(f"cannot skip {sorted(unknown)}; the steps are {list(STEPS)}")
    builders = {**SOURCE_BUILDERS, "view": partial(_build_view, published=published)}

    with RunLog(warehouse, "risk build") as log:

        def run_step(step: str, upstream_failed: bool = False) -> str:
            if step in skip:
                return "skipped"
            if upstream_failed:
                log.note(f"{step} needs a source that failed", logging.ERROR)
                return "failed"
            try:
                builders[step](ledger, warehouse)
            except _STEP_ERRORS as error:
                log.note(f"{step} failed: {error}", logging.ERROR)
                return "failed"
            log.note(f"built {step}")
            return "ok"

        _build_dimensions(ledger, warehouse)
        if log_sources := [source for source in _LOG_SOURCES if source not in skip]:
            try:
                ledger = ledger.with_logs_of(log_sources, ledger.history)
            except _STEP_ERRORS as error:
                log.note(
                    f"each source reads the logs by itself, as: {error}",
                    logging.WARNING,
                )
        outcomes = run_concurrently(
            ledger.spark, (partial(run_step, source) for source in SOURCE_BUILDERS)
        )
        statuses = {"blocks": "ok", **dict(zip(SOURCE_BUILDERS, outcomes, strict=True))}
        statuses["view"] = run_step(
            "view", any(statuses[s] == "failed" for s in _VIEW_SOURCES)
        )
    return union_all(
        _describe_table(warehouse, t, statuses[step])
        for t, step in _REPORTED_TABLES.items()
    )
