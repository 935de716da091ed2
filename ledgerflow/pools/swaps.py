"""Extract and decode swaps and compute their USD values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.chain.logs import (
    CHAIN_ORDER_COLUMNS,
    LOG_POSITION_COLUMNS,
    Selection,
    select_logs,
    with_block_time,
)
from ledgerflow.functions.decimals import money_product, money_signed_sum, scale_down
from ledgerflow.functions.times import Period
from ledgerflow.functions.words import (
    decode_hex,
    price_ratio,
    word_at,
    word_to_double,
    word_to_decimal,
    word_to_decimal_string,
)
from ledgerflow.operators.lookup import lookup_join_roles, explode_role_keys
from ledgerflow.operators.ranking import top_n
from ledgerflow.operators.sizing import broadcast_config, sized
from ledgerflow.oracles.prices import get_prices_as_of
from ledgerflow.pools.whitelist import DEFAULT_TOKEN_DECIMALS, SIDES
from ledgerflow.sources.scratch import materialize

# ABI words in a swap event's data payload, in order.
_SWAP_WORDS = ("amount0", "amount1", "sqrt_price", "liquidity", "tick")
_ADJUSTED_PRICE_SQL = "price_token1_per_token0 * power(10, decimals0 - decimals1)"


def select_swap_logs(
    logs: DataFrame,
    blocks: DataFrame,
    pools: Selection,
    topics: Selection,
    period: Period,
) -> DataFrame:
    """Return the pools' raw swap logs with block timestamps, without deduplicating."""
    timestamped_logs = with_block_time(select_logs(logs, pools, topics), blocks, period)
    return timestamped_logs.selectExpr(
        "address AS pool_address", *LOG_POSITION_COLUMNS, "topics", "data"
    )


def decode_swaps(swap_logs: DataFrame) -> DataFrame:
    """Decode the signed amounts, price, liquidity and tick of each swap log.

    If an ABI word is missing, only the columns derived from it are null.
    """
    word_columns = {
        name: word_at("payload", index) for index, name in enumerate(_SWAP_WORDS)
    }
    return (
        swap_logs.withColumn("payload", decode_hex("data"))
        .withColumns(word_columns)
        .withColumn("sqrt_price_value", word_to_double("sqrt_price"))
        .select(
            F.lower("pool_address").alias("pool"),
            *LOG_POSITION_COLUMNS,
            word_to_decimal("amount0", signed=True).alias("amount0"),
            word_to_decimal("amount1", signed=True).alias("amount1"),
            word_to_decimal_string("sqrt_price", signed=False).alias("sqrt_price_x96"),
            word_to_decimal("liquidity", signed=False).alias("liquidity"),
            word_to_decimal("tick", signed=True).alias("tick"),
            price_ratio("sqrt_price_value").alias("price_token1_per_token0"),
        )
    )


def rank_pools(swap_logs: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top pools by swap count."""
    by_pool = swap_logs.groupBy(F.lower("pool_address").alias("pool"))
    return top_n(
        by_pool.agg(F.count("*").alias("swap_count")),
        limit,
        F.desc("swap_count"),
        "pool",
    )


def get_latest_swaps(swaps: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest swaps by timestamp and chain order, as a quick data freshness check."""
    return top_n(
        swaps, limit, *map(F.desc, ("block_timestamp_utc", *CHAIN_ORDER_COLUMNS))
    )


def stable_pool_swaps(swaps: DataFrame, whitelist: DataFrame) -> DataFrame:
    """Return swaps between two stablecoins, with the pool price's deviation from parity."""
    return swaps.join(
        broadcast_config(whitelist.where("is_stable_pool")), "pool"
    ).selectExpr(
        *swaps.columns,
        f"{_ADJUSTED_PRICE_SQL} AS price_adjusted",
        f"abs({_ADJUSTED_PRICE_SQL} - 1) * 10000 AS parity_gap_bps",
    )


def with_oracle_prices(
    swaps: DataFrame, whitelist: DataFrame, tokens: DataFrame, prices: DataFrame
) -> DataFrame:
    """Enrich whitelisted swaps with pool metadata and each token's decimals and oracle price.

    ``token0_price_usd`` and ``token1_price_usd`` are the latest oracle prices as of the swap.
    """
    pools = whitelist
    for side in SIDES:
        token_metadata = tokens.selectExpr(
            f"token_address AS token{side}",
            f"decimals AS token{side}_decimals",
            f"feed_symbol AS token{side}_feed",
        )
        pools = pools.join(broadcast_config(token_metadata), f"token{side}", "left")
    whitelisted_swaps = sized(swaps.join(broadcast_config(pools), "pool"))

    feed_columns = {f"token{side}": f"token{side}_feed" for side in SIDES}
    time_keys = ["block_timestamp_utc"]
    as_of_prices = get_prices_as_of(
        explode_role_keys(whitelisted_swaps, "symbol", feed_columns, time_keys), prices
    )
    price_lookup = materialize(
        as_of_prices.withColumnRenamed("price_scaled", "price_usd")
    )
    return lookup_join_roles(
        whitelisted_swaps, price_lookup, "symbol", feed_columns, time_keys
    )


def value_swaps(
    swaps: DataFrame, whitelist: DataFrame, tokens: DataFrame, prices: DataFrame
) -> DataFrame:
    """Value both sides of each whitelisted swap in tokens and USD, exact to nine decimal places."""
    passthrough_columns = (
        "pool",
        "block_timestamp_utc",
        "tx_hash",
        "log_index",
        "amount0",
        "amount1",
        "price_token1_per_token0",
    )
    token_amounts = {
        f"amount{side}_norm": scale_down(
            f"amount{side}", f"coalesce(token{side}_decimals, {DEFAULT_TOKEN_DECIMALS})"
        )
        for side in SIDES
    }
    usd_amounts = {
        f"amount{side}_usd": money_product(
            f"amount{side}_norm", f"token{side}_price_usd"
        )
        for side in SIDES
    }
    notional = money_signed_sum(
        *((f"amount{side}_usd", f"amount{side}_norm") for side in SIDES)
    )
    return (
        with_oracle_prices(
            swaps.select(*passthrough_columns), whitelist, tokens, prices
        )
        .withColumns(token_amounts)
        .withColumns(usd_amounts)
        .selectExpr(
            *passthrough_columns,
            "token0_price_usd",
            "token1_price_usd",
            *token_amounts,
            *usd_amounts,
        )
        .withColumn("notional_usd", notional)
    )


def compute_spot_oracle_gaps(
    swaps: DataFrame, whitelist: DataFrame, tokens: DataFrame, prices: DataFrame
) -> DataFrame:
    """Compute the spot price's deviation from the oracle-implied price at each swap, in bps."""
    id_columns = ("pool", "block_timestamp_utc", "tx_hash", "log_index")
    spot_prices = swaps.select(*id_columns, "price_token1_per_token0")
    return (
        with_oracle_prices(spot_prices, whitelist, tokens, prices)
        .where("price_token1_per_token0 IS NOT NULL")
        .where("token0_price_usd > 0 AND token1_price_usd > 0")
        .selectExpr(
            *id_columns,
            f"{_ADJUSTED_PRICE_SQL} AS spot_price",
            "double(token0_price_usd) / double(token1_price_usd) AS oracle_price",
        )
        .selectExpr("*", "(spot_price / oracle_price - 1) * 10000 AS gap_bps")
    )


def estimate_slippage(
    swaps: DataFrame,
    whitelist: DataFrame,
    tokens: DataFrame,
    prices: DataFrame,
    order_sizes_usd: Sequence[int] = (10_000, 100_000),
) -> DataFrame:
    """Estimate the slippage of selling a fixed USD amount of either token right after each swap.

    Within its current price range, a pool acts as a constant-product AMM over two virtual reserves,
    so slippage is ``size / (reserve + size)`` before fees. The estimate assumes that the order
    stays in that range. It is null for a token without a positive oracle price.
    """
    id_columns = ("pool", "block_timestamp_utc", "tx_hash", "log_index")
    pool_states = swaps.select(
        *id_columns, "liquidity", "price_token1_per_token0"
    ).where("liquidity IS NOT NULL AND price_token1_per_token0 > 0")
    sqrt_price = "sqrt(price_token1_per_token0)"
    depth_exprs = (
        f"""IF(token{side}_price_usd > 0, double(token{side}_price_usd), NULL) * {reserve}
            / power(10, coalesce(token{side}_decimals, decimals{side})) AS depth{side}_usd"""
        for side, reserve in zip(
            SIDES,
            (f"liquidity / {sqrt_price}", f"liquidity * {sqrt_price}"),
            strict=True,
        )
    )
    slippage_exprs = (
        f"1e4 * order_usd / (depth{side}_usd + order_usd) AS sell{side}_slippage_bps"
        for side in SIDES
    )
    return (
        with_oracle_prices(pool_states, whitelist, tokens, prices)
        .withColumn(
            "order_usd", F.explode(F.lit(list(order_sizes_usd)).cast("array<bigint>"))
        )
        .selectExpr(*id_columns, "order_usd", *depth_exprs)
        .selectExpr("*", *slippage_exprs)
    )
