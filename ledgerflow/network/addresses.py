"""Address-level features of the transfer graph."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.chain.logs import CHAIN_ORDER_COLUMNS
from ledgerflow.functions.addresses import is_account
from ledgerflow.functions.times import HOUR, shift_time
from ledgerflow.operators.graph import (
    Edges,
    propagate_values,
    find_roots,
    find_nearest_source,
    page_rank,
)
from ledgerflow.operators.lookup import lookup_join
from ledgerflow.sources.scratch import materialize
from ledgerflow.transfers.identity import deduplicate_transfers


def links(transfers: DataFrame) -> DataFrame:
    """Filter to transfers between two different accounts, excluding mints and burns."""
    return transfers.where(is_account("from_addr") & is_account("to_addr")).where(
        "from_addr != to_addr"
    )


def compute_address_centrality(
    transfers: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute each address's in-degree, out-degree and PageRank over distinct edges."""
    edges = links(transfers).selectExpr("from_addr AS src", "to_addr AS dst").distinct()
    return page_rank(edges, damping, iterations).selectExpr(
        "node AS address", "in_degree", "out_degree", "rank AS hub_rank"
    )


def compute_sanction_distances(
    transfers: DataFrame, sanctions: DataFrame, max_hops: int = 3
) -> DataFrame:
    """Find each address's nearest sanctioned address within ``max_hops`` undirected edges."""
    undirected_edges_expr = (
        "stack(2, from_addr, to_addr, to_addr, from_addr) AS (src, dst)"
    )
    graph = Edges(links(transfers).selectExpr(undirected_edges_expr).distinct())
    nodes = graph.rows.selectExpr("src AS node").distinct()
    sources = materialize(sanctions.selectExpr("address AS node"))
    return nodes.join(
        find_nearest_source(graph, sources, max_hops), "node", "left"
    ).selectExpr("node AS address", "hops", "source AS nearest_sanctioned")


def propagate_risk(
    stable_transfers: DataFrame, risky_addresses: DataFrame, iterations: int = 5
) -> DataFrame:
    """Compute each address's ``exposure``: the share of inflow traced to ``risky_addresses``."""
    positive_transfers = links(stable_transfers).where("amount_norm > 0")
    edges = materialize(
        deduplicate_transfers(positive_transfers, "from_addr", "to_addr", "amount_norm")
        .groupBy(F.expr("from_addr AS src"), F.expr("to_addr AS dst"))
        .agg(F.sum("amount_norm").alias("weight"))
    )
    sources = materialize(risky_addresses.selectExpr("address AS node").distinct())
    return (
        edges.selectExpr("explode(array(src, dst)) AS node")
        .distinct()
        .join(sources.withColumn("is_source", F.lit(True)), "node", "left")
        .join(propagate_values(edges, sources, iterations), "node", "left")
        .selectExpr(
            "node AS address",
            "is_source IS TRUE AS is_source",
            "least(coalesce(value, 0), 1) AS exposure",
        )
    )


def find_funding_chains(
    transfers: DataFrame, max_funder_age: timedelta = 24 * HOUR
) -> DataFrame:
    """Build funding trees of new addresses, with each address's ``parent``, ``root`` and ``depth``.

    An address has a parent if its first transfer with another account was incoming and the sender
    was first seen at most ``max_funder_age`` earlier. That sender is the parent.
    """
    funder = F.expr("IF(address = to_addr, from_addr, NULL) AS funder")
    first_transfers = materialize(
        links(transfers)
        .selectExpr("*", "explode(array(from_addr, to_addr)) AS address")
        .groupBy("address")
        .agg(F.min(F.struct(*CHAIN_ORDER_COLUMNS, "ts", funder)).alias("link"))
        .selectExpr(
            "address AS node", "link.ts AS first_seen_ts", "link.funder AS parent"
        )
    )
    funders = first_transfers.select(
        F.col("node").alias("parent"),
        shift_time("first_seen_ts", max_funder_age).alias("fresh_until"),
    )
    parents = materialize(
        lookup_join(
            first_transfers.where("parent IS NOT NULL"), funders, ["parent"], "inner"
        )
        .where("first_seen_ts <= fresh_until")
        .select("node", "parent")
    )
    descendants = find_roots(parents)
    descendant_counts = descendants.groupBy("root").agg(
        F.count("*").alias("descendants")
    )
    nodes_with_roots = (
        first_transfers.drop("parent")
        .join(parents.join(descendants, "node"), "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    return lookup_join(nodes_with_roots, descendant_counts, ["root"]).selectExpr(
        "node AS address",
        "first_seen_ts",
        "parent",
        "root",
        "coalesce(depth, 0) AS depth",
        "1 + coalesce(descendants, 0) AS tree_size",
    )
