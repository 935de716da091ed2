"""Ad hoc SQL over warehouse tables and derived views, with ABI word decoder functions."""

import re
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.chain.blocks import BLOCK_LOOKUP_FUNCTION, register_block_lookup
from ledgerflow.compliance.freezes import (
    blacklist_snapshot,
    blacklist_timeline,
    policy_timeline,
)
from ledgerflow.functions.times import Period
from ledgerflow.functions.words import DECODERS, register_decoders
from ledgerflow.pools.swaps import decode_swaps, stable_pool_swaps, value_swaps
from ledgerflow.sources import tables
from ledgerflow.sources.warehouse import Warehouse

_TABLES_BY_NAME = {table.name: table for table in tables.ALL_TABLES}
_HISTORY_TABLES = (tables.ORACLE_PRICES.name, tables.FREEZE_EVENTS.name)
_EPOCH_DATE = date(1970, 1, 1)

# Maps each view to its builder function and the tables or views passed as arguments.
VIEWS = {
    "view_swaps": (decode_swaps, [tables.SWAP_LOGS.name]),
    "view_swaps_stable": (
        stable_pool_swaps,
        ["view_swaps", tables.POOL_WHITELIST.name],
    ),
    "view_swaps_usd": (
        value_swaps,
        [
            "view_swaps",
            tables.POOL_WHITELIST.name,
            tables.TOKENS.name,
            tables.ORACLE_PRICES.name,
        ],
    ),
    "view_freeze_timeline": (blacklist_timeline, [tables.FREEZE_EVENTS.name]),
    "view_freeze_policy_timeline": (policy_timeline, [tables.FREEZE_EVENTS.name]),
    "view_freeze_snapshot": (blacklist_snapshot, [tables.FREEZE_EVENTS.name]),
}


def relation(
    warehouse: Warehouse, name: str, period: Period | None = None
) -> DataFrame:
    """Return a table or one of the ``VIEWS``, filtering date-partitioned tables to ``period``.

    Views also read prices and freezes from before the period, since these may still be in effect.
    """
    if name in _TABLES_BY_NAME:
        df = warehouse.read(_TABLES_BY_NAME[name])
        filter_by_date = period and _TABLES_BY_NAME[name].is_by_day
        return (
            df.where(F.col("date").between(period.start, period.end))
            if filter_by_date
            else df
        )
    build_view, dependencies = VIEWS[name]
    history = period and Period(_EPOCH_DATE, period.end)
    return build_view(
        *(
            relation(
                warehouse,
                dependency,
                history if dependency in _HISTORY_TABLES else period,
            )
            for dependency in dependencies
        )
    )


def extract_identifiers(statement: str) -> set[str]:
    """Return a statement's lowercased word tokens, a superset of its relation and function names."""
    return set(re.findall(r"\w+", statement.lower()))


def prepare_query(
    warehouse: Warehouse, statement: str, period: Period | None = None
) -> DataFrame:
    """Return a lazy DataFrame for a query. Non-query statements raise ``ParseException``.

    Only referenced relations and functions are registered, so the others need not exist.
    """
    spark = warehouse.spark
    spark._jsparkSession.sessionState().sqlParser().parseQuery(statement)
    identifiers = extract_identifiers(statement)
    if not identifiers.isdisjoint(DECODERS):
        register_decoders(spark)
    if BLOCK_LOOKUP_FUNCTION in identifiers:
        register_block_lookup(warehouse.read(tables.BLOCKS))
    for name in identifiers & {*_TABLES_BY_NAME, *VIEWS}:
        relation(warehouse, name, period).createOrReplaceTempView(name)
    return spark.sql(statement)
