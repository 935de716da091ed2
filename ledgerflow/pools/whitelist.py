"""Build a validated pool whitelist from manually maintained config entries."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.sizing import broadcast_config

DEFAULT_TOKEN_DECIMALS = 18
SIDES = (0, 1)


def _ascii_lower_sql(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


def get_configured_pools(pool_configs: DataFrame) -> DataFrame:
    """Return every non-empty pool address in the config, whether or not it is whitelisted."""
    return pool_configs.where("address != ''").select("address")


def build_whitelist(pool_configs: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return one row per pool whose two tokens are each an address or a known symbol.

    Duplicate entries for a pool are resolved by keeping the one with the lowest ``source_key``.
    """
    symbol_lookup = (
        tokens.selectExpr("token_address", "explode(array(symbol, alt_symbol)) AS name")
        .groupBy(F.expr(_ascii_lower_sql("name")).alias("name"))
        .agg(F.min("token_address").alias("named_address"))
    )
    entries = pool_configs.where("address != ''")
    for side in SIDES:
        token_column = f"token{side}"
        stable_flags = tokens.selectExpr(
            f"token_address AS {token_column}", f"is_stable AS stable{side}"
        )
        entries = (
            entries.join(
                broadcast_config(symbol_lookup),
                F.expr(f"{_ascii_lower_sql(token_column)} = name"),
                "left",
            )
            .withColumn(
                token_column, F.expr(f"coalesce(named_address, lower({token_column}))")
            )
            .drop(*symbol_lookup.columns)
            .where(f"startswith({token_column}, '0x')")
            .join(broadcast_config(stable_flags), token_column, "left")
        )
    entry_sql = f"""struct(token0, token1, coalesce(fee, 0) AS fee_tier,
                       coalesce(decimals0, {DEFAULT_TOKEN_DECIMALS}) AS decimals0,
                       coalesce(decimals1, {DEFAULT_TOKEN_DECIMALS}) AS decimals1,
                       source_key, (stable0 AND stable1) IS TRUE AS is_stable_pool)"""
    return (
        entries.groupBy(F.lower("address").alias("pool"))
        .agg(F.expr(f"min_by({entry_sql}, source_key) AS entry"))
        .select("pool", "entry.*")
    )


def get_traded_tokens(whitelist: DataFrame, tokens: DataFrame) -> DataFrame:
    """Map each whitelisted ``pool`` to the symbol of every known ``token`` that it trades."""
    pool_tokens = whitelist.selectExpr(
        "pool", "explode(array(token0, token1)) AS token_address"
    )
    matched_tokens = pool_tokens.join(broadcast_config(tokens), "token_address")
    return matched_tokens.selectExpr("pool", "symbol AS token")
