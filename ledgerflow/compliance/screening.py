"""Screen transfers against blacklists and sanctions lists."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.compliance.freezes import IS_LISTING
from ledgerflow.compliance.risk_sources import RiskSource
from ledgerflow.functions.times import HOUR
from ledgerflow.operators.asof import find_interval_matches
from ledgerflow.operators.folds import SUM
from ledgerflow.operators.lookup import (
    lookup_join,
    lookup_join_roles,
    explode_role_keys,
)
from ledgerflow.operators.sizing import sized
from ledgerflow.operators.sliding import Span, aggregate_sliding_windows
from ledgerflow.sources.scratch import materialize
from ledgerflow.transfers.identity import (
    ADDRESS_COLUMNS_BY_SIDE,
    TRANSFER_KEY,
    deduplicate_transfers,
)


def _explode_parties(transfers: DataFrame) -> DataFrame:
    """Explode each transfer into one row per distinct party (``subject``), with its ``side``."""
    return transfers.selectExpr(
        "*", "explode(array(from_addr, nullif(to_addr, from_addr))) AS subject"
    ).selectExpr(
        "*",
        """CASE WHEN from_addr = to_addr THEN 'both'
                WHEN subject = from_addr THEN 'from' ELSE 'to' END AS side""",
    )


def with_blacklist_flags(transfers: DataFrame, timeline: DataFrame) -> DataFrame:
    """Flag senders and receivers that were on the token's blacklist at the end of the block.

    Few addresses are ever blacklisted, so the timeline lookup is limited to their blocks, and only
    the matches are joined back to the transfers.
    """
    blacklist_intervals = sized(
        timeline.where("is_blacklisted").withColumnsRenamed(
            {"token": "token_address", "is_blacklisted": "blacklisted"}
        )
    )
    holder_key = ["token_address", "subject"]
    token_block_key = ["token_address", "block_number"]
    parties = explode_role_keys(
        transfers, "subject", ADDRESS_COLUMNS_BY_SIDE, token_block_key
    )
    candidates = lookup_join(
        parties,
        blacklist_intervals.select(*holder_key).distinct(),
        holder_key,
        "left_semi",
    )
    matches = materialize(
        find_interval_matches(
            candidates, blacklist_intervals, holder_key, "block_number", ["blacklisted"]
        )
    )
    return lookup_join_roles(
        transfers, matches, "subject", ADDRESS_COLUMNS_BY_SIDE, token_block_key
    ).selectExpr(
        *transfers.columns,
        *(
            f"{side}_blacklisted IS TRUE AS {side}_blacklisted"
            for side in ADDRESS_COLUMNS_BY_SIDE
        ),
    )


def risk_alerts(
    standardized: DataFrame, sanctions: DataFrame, timeline: DataFrame
) -> DataFrame:
    """Return one alert per transfer with a party that is sanctioned or blacklisted at its block."""
    flagged = with_blacklist_flags(standardized, timeline)
    risky_transfers = (
        lookup_join_roles(
            flagged, sanctions, "address", ADDRESS_COLUMNS_BY_SIDE, like=standardized
        )
        .selectExpr(
            "*",
            "coalesce(from_source, to_source) IS NOT NULL AS direct_sanctions_risk",
            "from_blacklisted OR to_blacklisted AS is_blacklisted",
        )
        .where("direct_sanctions_risk OR is_blacklisted")
    )
    detail_columns = ("ts", "token", "from_addr", "to_addr", "amount_norm")
    reason_expr = (
        f"IF(is_blacklisted, '{RiskSource.FREEZE}', '{RiskSource.SANCTION}') AS reason"
    )
    alerts = deduplicate_transfers(
        risky_transfers, *detail_columns, "direct_sanctions_risk", "is_blacklisted"
    )
    return alerts.selectExpr("*", reason_expr)


def find_transfers_in_freeze_blocks(
    standardized: DataFrame, events: DataFrame
) -> DataFrame:
    """Join each transfer to the freeze events in the same block that target one of its parties."""
    join_key = ["block_number", "subject"]
    event_key_exprs = (f"{name} AS freeze_{name}" for name in TRANSFER_KEY)
    freezes = sized(events.selectExpr(*join_key, "action", *event_key_exprs))
    # Deduplicate before the final join so that it only produces pairs that belong in the result.
    matched_parties = lookup_join(
        _explode_parties(standardized),
        freezes.select(join_key).distinct(),
        join_key,
        "inner",
    )
    transfers = sized(
        matched_parties.dropDuplicates([*TRANSFER_KEY, "subject"]).select(
            *TRANSFER_KEY, *join_key, "token", "amount_norm", "side"
        )
    )
    return lookup_join(transfers, freezes, join_key, "inner").selectExpr(
        *TRANSFER_KEY,
        "freeze_tx_hash",
        "freeze_log_index",
        "block_number",
        "token",
        "amount_norm",
        "subject",
        "action",
        "side",
        "log_index < freeze_log_index AS before_event",
    )


def summarize_activity_around_listings(
    standardized: DataFrame, events: DataFrame, window: timedelta = 24 * HOUR
) -> DataFrame:
    """Aggregate an address's transfers of a token in the windows before and after blacklisting."""
    holder_key = ["token", "subject"]
    time_column = "block_timestamp_utc"
    listings = sized(
        events.where(f"{IS_LISTING} AND subject IS NOT NULL").select(
            *holder_key, time_column, "tx_hash", "log_index"
        )
    )
    parties = _explode_parties(
        standardized.withColumns(
            {"token": F.col("token_address"), time_column: F.col("ts")}
        )
    )
    listed_parties = lookup_join(
        parties, listings.select(*holder_key).distinct(), holder_key, "left_semi"
    )
    activity = (
        listed_parties.dropDuplicates([*TRANSFER_KEY, "subject"])
        .groupBy(*holder_key, time_column)
        .agg(
            F.count("*").alias("transfers"),
            F.expr("sum(IF(side != 'to', amount_norm, NULL)) AS sent"),
            F.expr("sum(IF(side != 'from', amount_norm, NULL)) AS received"),
        )
    )
    spans = {"before": Span(back=window), "after": Span(ahead=window)}
    window_totals = aggregate_sliding_windows(
        activity, listings, holder_key, time_column, spans, SUM
    )
    metric_columns = [
        f"{name}_{span}" for name in ("transfers", "sent", "received") for span in spans
    ]
    return lookup_join(listings, window_totals, [*holder_key, time_column]).selectExpr(
        *listings.columns,
        *(f"coalesce({name}, 0) AS {name}" for name in metric_columns),
    )
