"""Predefined pool queries over the input tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.ledger import Ledger
from ledgerflow.plans.intake import publish_whitelist
from ledgerflow.pools import liquidity, swaps
from ledgerflow.sources import tables
from ledgerflow.sources.warehouse import Warehouse
from ledgerflow.transfers.identity import deduplicate_transfers


def pool_whitelist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a validated whitelist with token addresses from the manually curated pool entries."""
    warehouse = Warehouse.temporary(spark)
    publish_whitelist(warehouse, Ledger(spark, data_dir).whitelist)
    return warehouse.read(tables.POOL_WHITELIST)


def swap_logs_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract swap logs for the configured pools, with block timestamps."""
    return Warehouse.temporary(spark).store(
        tables.SWAP_LOGS, Ledger(spark, data_dir).swap_logs
    )


def swaps_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode swap logs into signed amounts, pool price, liquidity and tick."""
    return Ledger(spark, data_dir).swaps


def swaps_stable_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return swaps between two stablecoins, with the pool price's deviation from parity."""
    ledger = Ledger(spark, data_dir)
    return swaps.stable_pool_swaps(ledger.swaps, ledger.whitelist)


def swaps_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value both sides of each whitelisted swap in USD using point-in-time oracle prices."""
    ledger = Ledger(spark, data_dir)
    return swaps.value_swaps(
        ledger.swaps, ledger.whitelist, ledger.tokens, ledger.prices
    )


def oracle_spot_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap between the pool's spot price and the oracle-implied price at each swap."""
    ledger = Ledger(spark, data_dir)
    return swaps.compute_spot_oracle_gaps(
        ledger.swaps, ledger.whitelist, ledger.tokens, ledger.prices
    )


def swap_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate slippage for $10,000 and $100,000 orders after each swap."""
    ledger = Ledger(spark, data_dir)
    return swaps.estimate_slippage(
        ledger.swaps, ledger.whitelist, ledger.tokens, ledger.prices
    )


def latest_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest decoded swaps as a freshness and sanity check on the extract."""
    return swaps.get_latest_swaps(Ledger(spark, data_dir).swaps.drop("sqrt_price_x96"))


def top_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten configured pools by swap count."""
    return swaps.rank_pools(Ledger(spark, data_dir).swap_logs)


def liquidity_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score liquidity risk at each swap, relative to the same pool's swaps that day."""
    return liquidity.score_liquidity(Ledger(spark, data_dir).swaps)


def transfer_pool_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transfer to the latest known state of a whitelisted pool that trades its token."""
    ledger = Ledger(spark, data_dir)
    states = liquidity.build_token_pool_states(
        ledger.swaps, ledger.whitelist, ledger.tokens
    )
    transfers = deduplicate_transfers(ledger.standardized, "block_number", "token")
    return liquidity.with_pool_state(transfers, states, like=ledger.standardized)


def pair_reserve_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reserves of two-token pools, with the reserve imbalance of stablecoin pools."""
    ledger = Ledger(spark, data_dir)
    return liquidity.compute_reserve_imbalance(
        ledger.logs, ledger.topics("sync"), ledger.whitelist
    )


def virtual_price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day-over-day drift of each basket pool's virtual price."""
    return liquidity.compute_daily_price_drift(Ledger(spark, data_dir).pool_readings)
