"""Liquidity risk and reserve imbalance metrics for pools."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.chain.logs import (
    CHAIN_ORDER_COLUMNS,
    LOG_POSITION_COLUMNS,
    Selection,
    deduplicate_logs,
    select_logs,
)
from ledgerflow.functions.times import utc_date
from ledgerflow.functions.words import decode_hex, word_at, word_to_double
from ledgerflow.operators.asof import asof_join
from ledgerflow.operators.lookup import lookup_join
from ledgerflow.operators.ranking import compute_value_ranks
from ledgerflow.operators.sizing import broadcast_config, sized
from ledgerflow.pools.whitelist import SIDES, get_traded_tokens

POOL_STATE_COLUMNS = ("pool", "swap_block", "liquidity", "liquidity_risk_score")


def score_liquidity(swaps: DataFrame) -> DataFrame:
    """Score each swap from 0 (highest liquidity) to 1 (lowest) within its pool and UTC date."""
    columns = ("pool", *LOG_POSITION_COLUMNS, "liquidity")
    date_col = utc_date("block_timestamp_utc").alias("date")
    liquidity_df = sized(
        swaps.where("liquidity IS NOT NULL").select(*columns, date_col)
    )
    ranks = compute_value_ranks(liquidity_df, ["pool", "date"], "liquidity")
    return lookup_join(liquidity_df, ranks, ["pool", "date", "liquidity"]).selectExpr(
        *columns,
        "coalesce(try_divide(peers - 1 - smaller, peers - 1), 1) AS liquidity_risk_score",
    )


def build_token_pool_states(
    swaps: DataFrame, whitelist: DataFrame, tokens: DataFrame
) -> DataFrame:
    """Return liquidity scores for whitelisted pools, one row per swap and known ``token`` traded."""
    return score_liquidity(swaps).join(
        broadcast_config(get_traded_tokens(whitelist, tokens)), "pool"
    )


def with_pool_state(
    transfers: DataFrame, states: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Join each transfer to its token's latest pool state as of the end of the transfer's block.

    ``states`` is the output of ``build_token_pool_states``. ``like`` is an optional DataFrame that
    is cheaper to compute and contains every ``token`` and ``block_number`` in ``transfers``.
    """
    swaps = states.withColumn("swap_block", F.col("block_number"))
    joined = asof_join(
        transfers,
        swaps,
        ["token"],
        "block_number",
        POOL_STATE_COLUMNS,
        CHAIN_ORDER_COLUMNS,
        like=like,
    )
    return joined.select(*transfers.columns, *POOL_STATE_COLUMNS)


def compute_reserve_imbalance(
    logs: DataFrame, topics: Selection, whitelist: DataFrame
) -> DataFrame:
    """Decode two-token pool reserves; a balanced stablecoin pool has a ``token0_share`` of 0.5."""
    reserves = (
        (word_to_double(f"word{side}") / F.pow(10.0, f"decimals{side}")).alias(
            f"reserve{side}"
        )
        for side in SIDES
    )
    updates = (
        select_logs(logs, topics=topics)
        .join(broadcast_config(whitelist), F.expr("contract = pool"))
        .withColumn("payload", decode_hex("data"))
        .withColumns({f"word{side}": word_at("payload", side) for side in SIDES})
        .where("word1 IS NOT NULL")
        .select("pool", *LOG_POSITION_COLUMNS, *reserves, "is_stable_pool")
    )
    return deduplicate_logs(updates).selectExpr(
        "* EXCEPT (is_stable_pool)",
        "try_divide(reserve1, reserve0) AS reserve_ratio",
        "IF(is_stable_pool, try_divide(reserve0, reserve0 + reserve1), NULL) AS token0_share",
    )


def compute_daily_price_drift(readings: DataFrame) -> DataFrame:
    """Return each basket pool's closing virtual price per UTC day and drift from the prior close."""
    # The window runs after aggregation, over one row per pool and date.
    pool_window = Window.partitionBy("pool").orderBy("date")
    close = F.col("close_price").cast("double")
    return (
        readings.where("virtual_price > 0")
        .groupBy(
            F.lower("pool_address").alias("pool"), utc_date("observed_at").alias("date")
        )
        .agg(
            F.count("*").alias("readings"),
            F.expr(
                "max_by(virtual_price, struct(observed_at, reading_id)) AS close_price"
            ),
        )
        .withColumns(
            {
                "previous_date": F.lag("date").over(pool_window),
                "drift_bps": (close / F.lag(close).over(pool_window) - 1) * 10000,
            }
        )
    )
