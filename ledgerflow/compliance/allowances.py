"""The spending allowances that token owners grant."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.chain.logs import (
    CHAIN_ORDER_COLUMNS,
    Selection,
    deduplicate_logs,
    select_logs,
)
from ledgerflow.functions.words import (
    MAX_UNSIGNED,
    decode_hex,
    topic_to_address,
    word_at,
    word_to_decimal_string,
)
from ledgerflow.operators.ordered import order_within_keys
from ledgerflow.operators.sizing import broadcast_config


def track_allowances(
    logs: DataFrame, topics: Selection, tokens: DataFrame
) -> DataFrame:
    """Each approval with the allowance it replaces.

    It is a jump if it newly grants an unlimited allowance, or raises a positive one tenfold.
    """
    symbols = tokens.selectExpr("token_address AS contract", "symbol AS token")
    approvals = (
        select_logs(logs, topics=topics)
        .join(broadcast_config(symbols), "contract")
        .where("size(topics) >= 3")
        .withColumn("payload", decode_hex("data"))
        .select(
            "token",
            topic_to_address("get(topics, 1)").alias("owner"),
            topic_to_address("get(topics, 2)").alias("spender"),
            "block_number",
            "tx_hash",
            "log_index",
            word_at("payload", 0).alias("allowance"),
        )
        .where("owner IS NOT NULL AND spender IS NOT NULL AND allowance IS NOT NULL")
    )
    granted = deduplicate_logs(approvals).withColumn(
        "allowance", word_to_decimal_string("allowance", signed=False)
    )

    # Allowances outgrow every numeric type, but padded digits compare as their numbers do.
    width = len(str(10 * MAX_UNSIGNED))
    tenfold = f"lpad(allowance, {width}, '0') >= lpad(previous_allowance || '0', {width}, '0')"
    return (
        order_within_keys(granted, ["token", "owner", "spender"], CHAIN_ORDER_COLUMNS)
        .previous(previous_allowance="allowance")
        .derive(is_unlimited=f"allowance = '{MAX_UNSIGNED}'")
        .rows.withColumn(
            "is_jump",
            F.expr("is_unlimited AND previous_allowance IS DISTINCT FROM allowance")
            | F.expr(f"(previous_allowance != '0' AND {tenfold}) IS TRUE"),
        )
    )
