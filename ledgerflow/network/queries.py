"""Predefined transfer graph queries over the input tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.compliance.freezes import blacklist_snapshot
from ledgerflow.ledger import Ledger
from ledgerflow.network import addresses, routes
from ledgerflow.transfers.identity import filter_stable_transfers


def address_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each address's centrality: in-degree, out-degree and PageRank."""
    return addresses.compute_address_centrality(Ledger(spark, data_dir).standardized)


def sanction_hop_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each address's distance to the nearest sanctioned address, up to three hops."""
    ledger = Ledger(spark, data_dir)
    return addresses.compute_sanction_distances(ledger.standardized, ledger.sanctions)


def risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk from sanctioned and blacklisted addresses along stablecoin transfers."""
    ledger = Ledger(spark, data_dir)
    blacklisted = blacklist_snapshot(ledger.freeze_events).where("is_blacklisted")
    risky_addresses = ledger.sanctions.select("address").union(
        blacklisted.select("subject")
    )
    return addresses.propagate_risk(
        filter_stable_transfers(ledger.standardized, ledger.tokens), risky_addresses
    )


def new_address_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chains in which one new address funds another, and trace each to its root."""
    return addresses.find_funding_chains(Ledger(spark, data_dir).standardized)


def routing_obfuscation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each transaction obfuscates its route through unlabeled intermediaries."""
    return routes.compute_route_metrics(Ledger(spark, data_dir).labeled)
