"""Transfer aggregations by day, hour, category and direction."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.addresses import is_zero_address
from ledgerflow.functions.decimals import scale_down
from ledgerflow.functions.times import HOUR, Period, floor_time, utc_date
from ledgerflow.operators.compact import pack_hex
from ledgerflow.transfers.classify import Direction
from ledgerflow.transfers.identity import (
    deduplicate_transfers,
    filter_stable_transfers,
    get_stable_tokens,
)

FLOW_KEY = ("date", "chain", "token", "category", "direction")

_DECIMAL_SCALE = 18
_DECIMAL_INTEGER_DIGITS = 20


def sum_daily_flows(classified: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Count distinct transactions and sum amounts per UTC day, token, category and direction.

    Duplicate rows are included in the sum, so that data loaded twice is detectable. Spark counts
    distinct values in two stages; the first distributes even a skewed group by transaction.
    """
    return (
        classified.withColumn("date", utc_date("ts"))
        .groupBy(*FLOW_KEY, *extra_keys)
        .agg(
            F.count_distinct(pack_hex("tx_hash")).alias("tx_count"),
            F.expr("coalesce(sum(amount_norm), 0) AS total_amount"),
        )
    )


def merge_file_flows(file_flows: DataFrame) -> DataFrame:
    """Sum daily flows across files. A transaction that spans two files is counted twice."""
    return file_flows.groupBy(*FLOW_KEY).agg(
        F.sum("tx_count").alias("tx_count"), F.sum("total_amount").alias("total_amount")
    )


def sum_hourly_flows(classified: DataFrame) -> DataFrame:
    """Aggregate distinct transactions, volume and distinct addresses per UTC hour.

    Results are also grouped by token, category, direction, sender type and receiver type.
    """
    keys = ("hour_ts", "token", "category", "direction", "from_type", "to_type")
    # Explode the transaction hash and both addresses into one column to count them in one shuffle.
    member_volumes = (
        classified.withColumn("hour_ts", floor_time("ts", HOUR))
        .selectExpr(
            *keys,
            "amount_norm",
            "posexplode(array(tx_hash, from_addr, to_addr)) AS (role, member)",
        )
        .groupBy(*keys, F.expr("role = 0 AS is_tx"), "member")
        .agg(F.sum("amount_norm").alias("volume"))
    )
    return member_volumes.groupBy(*keys).agg(
        F.expr("count(IF(is_tx, member, NULL)) AS tx_count"),
        F.expr("coalesce(sum(IF(is_tx, volume, NULL)), 0) AS volume_sum"),
        F.expr("count(IF(is_tx, NULL, member)) AS unique_addr"),
    )


def sum_exact_flows(classified: DataFrame) -> DataFrame:
    """Compute daily totals as ``decimal(38,18)``, exact to the base unit regardless of row order.

    Amounts too large for that type are counted, not summed. Integer and fractional parts are summed
    separately with extra precision, so a total is null only if the final value overflows.
    """
    scale_factor = 10**_DECIMAL_SCALE
    precision = _DECIMAL_INTEGER_DIGITS + _DECIMAL_SCALE
    padded = f"lpad(digits, {precision}, '0')"
    amounts = (
        classified.withColumn("date", utc_date("ts"))
        .selectExpr(
            *FLOW_KEY,
            "IF(amount_norm < 0, '-', '') AS sign",
            f"""IF(amount_norm IS NULL, NULL, trim(LEADING '-0' FROM amount_raw)
                   || repeat('0', int({_DECIMAL_SCALE} - decimals))) AS digits""",
        )
        .selectExpr(
            *FLOW_KEY,
            "sign",
            f"length(digits) <= {precision} AS fits",
            f"{padded} AS digits",
        )
    )

    def build_sum_sql(digits: str) -> str:
        return (
            f"coalesce(sum(IF(fits, CAST(sign || {digits} AS DECIMAL(28,0)), NULL)), 0)"
        )

    sums = amounts.groupBy(*FLOW_KEY).agg(
        F.expr("count_if(fits) AS summed_rows"),
        F.expr("count_if(fits IS NULL) AS unreadable_rows"),
        F.expr("count_if(NOT fits) AS oversized_rows"),
        F.expr(build_sum_sql(f"left(digits, {_DECIMAL_INTEGER_DIGITS})")).alias(
            "whole"
        ),
        F.expr(build_sum_sql(f"right(digits, {_DECIMAL_SCALE})")).alias("fraction"),
    )
    columns = (*FLOW_KEY, "summed_rows", "unreadable_rows", "oversized_rows")
    # Borrow one token from the integer part, so that scaling up overflows only if the total does.
    sign = "IF(whole < 0, -1, 1)"
    total_units = f"try_add(try_multiply(whole - {sign}, {scale_factor}), fraction + {sign} * {scale_factor})"
    return sums.selectExpr(
        *columns,
        f"whole + fraction div {scale_factor} AS whole",
        f"fraction % {scale_factor} AS fraction",
    ).select(
        *columns,
        scale_down(total_units, _DECIMAL_SCALE, "DECIMAL(38,18)").alias("total_amount"),
    )


def compute_supply_changes(standardized: DataFrame, tokens: DataFrame) -> DataFrame:
    """Compute daily mints, burns and the cumulative supply change for each stablecoin."""
    mints_and_burns = (
        filter_stable_transfers(standardized, tokens)
        .withColumns(
            {
                "date": utc_date("ts"),
                "is_mint": is_zero_address("from_addr"),
                "is_burn": is_zero_address("to_addr"),
            }
        )
        .where("is_mint OR is_burn")
    )
    # The window is applied after aggregation, to only one row per token and day.
    cumulative_window = Window.partitionBy("token").orderBy("date")
    return (
        deduplicate_transfers(
            mints_and_burns, "token", "date", "is_mint", "is_burn", "amount_norm"
        )
        .groupBy("token", "date")
        .agg(
            F.expr("count_if(is_mint) AS mints"),
            F.expr("count_if(is_burn) AS burns"),
            F.expr("coalesce(sum(IF(is_mint, amount_norm, NULL)), 0) AS minted"),
            F.expr("coalesce(sum(IF(is_burn, amount_norm, NULL)), 0) AS burned"),
        )
        .withColumn(
            "supply_change", F.expr("sum(minted - burned)").over(cumulative_window)
        )
    )


def build_replay_series(
    flows: DataFrame, tokens: DataFrame, period: Period
) -> DataFrame:
    """Build a gap-filled daily series per stablecoin, with amounts pivoted by direction."""
    dates = F.explode(F.sequence(F.lit(period.start), F.lit(period.end))).alias("date")
    date_spine = get_stable_tokens(tokens).select("token", dates)
    direction_sums = (
        F.expr(
            f"sum(IF(direction = '{direction}', total_amount, 0)) AS {direction.lower()}"
        )
        for direction in Direction
    )
    return (
        date_spine.join(flows, ["token", "date"], "left")
        .groupBy("token", "date")
        .agg(*direction_sums)
        .withColumn("total_amount", F.expr(" + ".join(d.lower() for d in Direction)))
    )
