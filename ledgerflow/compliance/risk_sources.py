"""Resolve overlapping and conflicting risk sources into a single timeline per address."""

from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.folds import SUM
from ledgerflow.operators.frames import union_all
from ledgerflow.operators.ordered import order_within_keys

MALICIOUS_TYPE = "MALICIOUS"


class RiskSource(StrEnum):
    """Sources that flag an address as risky, in priority order (most trusted first)."""

    FREEZE = "onchain_freeze"
    SANCTION = "ofac_offchain"
    LABEL = "community_label"


def resolve_risk_sources(
    blacklist_timeline: DataFrame, listing_intervals: DataFrame, type_history: DataFrame
) -> DataFrame:
    """Return non-overlapping intervals per address, each with its highest-priority active source.

    A sweep line over each address's interval endpoints counts the active intervals per source.
    """
    intervals_by_source = {
        RiskSource.FREEZE: blacklist_timeline.where("is_blacklisted").selectExpr(
            "subject AS address",
            "from_ts AS effective_from",
            "to_ts_excl AS effective_to",
        ),
        RiskSource.SANCTION: listing_intervals,
        RiskSource.LABEL: type_history.where(f"address_type = '{MALICIOUS_TYPE}'"),
    }
    intervals = union_all(
        df.selectExpr(
            "address", "effective_from", "effective_to", f"'{source}' AS source"
        )
        for source, df in intervals_by_source.items()
    )
    count_deltas = (
        intervals.where(
            "address IS NOT NULL AND (effective_from < effective_to) IS NOT FALSE"
        )
        .selectExpr("*", "stack(2, effective_from, 1, effective_to, -1) AS (ts, step)")
        .where("ts IS NOT NULL")
        .groupBy("address", "ts")
        .agg(*(F.expr(f"sum(IF(source = '{s}', step, 0)) AS {s}") for s in RiskSource))
    )
    priority_cases = " ".join(
        f"WHEN {source} > 0 THEN '{source}'" for source in RiskSource
    )
    return (
        order_within_keys(count_deltas, ["address"], ["ts"])
        .running(SUM, **{source.value: source.value for source in RiskSource})
        .derive(risk_source=f"CASE {priority_cases} END")
        .runs("risk_source")
        .where("risk_source IS NOT NULL")
    )
