"""Metrics for token routing within a transaction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.addresses import is_account
from ledgerflow.operators.sizing import is_small
from ledgerflow.operators.skew import find_hot_keys
from ledgerflow.transfers.identity import TRANSFER_KEY


def compute_route_metrics(labeled_transfers: DataFrame) -> DataFrame:
    """Compute relay counts and other routing metrics for each multi-leg transaction.

    A relay is an address that receives in one leg and sends in a later one, so only its first and
    last legs as sender and receiver are needed. To avoid self-joining or collecting legs, each is
    unpivoted into four rows (leg, token, sender and receiver), which are then aggregated.
    """
    legs = labeled_transfers.selectExpr(
        *TRANSFER_KEY,
        "token",
        "from_addr",
        "to_addr",
        "from_type IS NULL AS from_unlabeled",
        "to_type IS NULL AS to_unlabeled",
    )
    if not is_small(legs) and find_hot_keys(legs, ["tx_hash"]) is None:
        # tx_hash is not skewed, so both aggregations below can share a single shuffle.
        legs = legs.repartition("tx_hash")
    unpivoted_legs = legs.selectExpr(
        "tx_hash",
        "log_index",
        """stack(4, 'leg',     string(log_index), NULL,  NULL,
                    'token',   token,             NULL,  NULL,
                    'address', from_addr,         true,  from_unlabeled,
                    'address', to_addr,           false, to_unlabeled)
           AS (kind, member, sends, unlabeled)""",
    ).where((F.col("kind") != "address") | is_account("member"))
    is_relay = "first_received < last_sent"
    return (
        unpivoted_legs.groupBy("tx_hash", "kind", "member")
        .agg(
            F.min("log_index").alias("first_leg"),
            F.expr("min(log_index) FILTER (WHERE sends) AS first_sent"),
            F.expr("max(log_index) FILTER (WHERE sends) AS last_sent"),
            F.expr("min(log_index) FILTER (WHERE NOT sends) AS first_received"),
            F.expr("max(log_index) FILTER (WHERE NOT sends) AS last_received"),
            F.max("unlabeled").alias("unlabeled"),
        )
        .groupBy("tx_hash")
        .agg(
            F.expr("count_if(kind = 'leg') AS legs"),
            F.expr("count_if(kind = 'token') AS tokens"),
            F.expr("count_if(kind = 'address') AS addresses"),
            F.expr(f"count_if({is_relay}) AS relays"),
            F.expr(f"count_if({is_relay} AND unlabeled) AS unlabeled_relays"),
            F.expr(
                "min(first_sent) FILTER (WHERE first_sent < last_received) <=> min(first_leg)"
            ).alias("is_round_trip"),
        )
        .where("legs >= 2")
    )
