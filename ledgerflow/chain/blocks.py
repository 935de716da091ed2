"""Build the block dimension and map off-chain timestamps to blocks."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.times import HOUR, to_micros, midnight, utc_date, utc_hour
from ledgerflow.operators.asof import asof_join

# Maximum offset at which an off-chain reading and its block still count as simultaneous.
ALIGNMENT_LIMIT = timedelta(seconds=30)
BLOCK_LOOKUP_FUNCTION = "block_at_or_before"

_BLOCK_COLUMNS = ("block_number", "block_timestamp_utc")


def build_block_dimension(chain_blocks: DataFrame, start: date) -> DataFrame:
    """Return blocks from ``start`` onward with their UTC timestamp, date and hour."""
    return chain_blocks.where(F.col("block_timestamp") >= midnight(start)).select(
        "block_number",
        F.col("block_timestamp").alias("block_timestamp_utc"),
        utc_date("block_timestamp").alias("block_date"),
        utc_hour("block_timestamp").alias("block_hour"),
    )


def _with_block(
    df: DataFrame, ts_col: str, blocks: DataFrame, nearest: bool
) -> DataFrame:
    matched = asof_join(
        df.withColumn("_at", F.unix_micros(ts_col)),
        blocks.withColumn("_at", F.unix_micros("block_timestamp_utc")),
        on=[],
        at="_at",
        values=_BLOCK_COLUMNS,
        tiebreak=["block_number"],
        nearest=nearest,
    )
    return matched.select(*df.columns, *_BLOCK_COLUMNS)


def with_block_at_or_before(df: DataFrame, ts_col: str, blocks: DataFrame) -> DataFrame:
    """Add the latest block at or before ``ts_col``, so no future state leaks in."""
    return _with_block(df, ts_col, blocks, nearest=False)


def with_nearest_block(df: DataFrame, ts_col: str, blocks: DataFrame) -> DataFrame:
    """Add the nearest block in either direction and its offset. Ties go to the earlier block."""
    offset = f"unix_micros(block_timestamp_utc) - unix_micros({ts_col})"
    return _with_block(df, ts_col, blocks, nearest=True).selectExpr(
        "*",
        f"{offset} AS offset_micros",
        f"coalesce(abs({offset}) <= {to_micros(ALIGNMENT_LIMIT)}, false) AS within_30s",
    )


def get_block_number_at(
    blocks: DataFrame, timestamp: datetime, nearest: bool = False
) -> int | None:
    """Return the number of the latest block at or before ``timestamp``.

    If ``nearest`` is set, search in both directions. Naive datetimes are treated as UTC.
    """
    timestamp = timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    offset = F.unix_micros("block_timestamp_utc") - F.unix_micros(F.lit(timestamp))
    candidates = (
        blocks if nearest else blocks.where(F.col("block_timestamp_utc") <= timestamp)
    )
    closest = candidates.orderBy(F.abs(offset), offset, F.desc("block_number")).first()
    return closest.block_number if closest else None


def register_block_lookup(blocks: DataFrame) -> None:
    """Register the temporary SQL function ``block_at_or_before(time)`` for literals or columns.

    The function joins on the hour. Each hourly bucket holds that hour's blocks plus the last
    preceding block.
    """

    def hour_bucket_sql(ts_col: str) -> str:
        return f"unix_micros({ts_col}) DIV {to_micros(HOUR)}"

    block_struct = "struct(block_timestamp_utc AS ts, block_number AS number)"
    bucketed = blocks.selectExpr(
        f"{hour_bucket_sql('block_timestamp_utc')} AS hour", f"{block_struct} AS block"
    )
    last_per_hour = bucketed.groupBy("hour").agg(F.max("block").alias("block"))
    # An unpartitioned window is safe here because there is only one row per hour.
    next_hour = F.lead("hour").over(Window.orderBy("hour"))
    forward_filled = last_per_hour.withColumn("next_hour", next_hour).selectExpr(
        "explode(sequence(hour + 1, next_hour)) AS hour", "block"
    )
    blocks_by_hour = (
        bucketed.union(forward_filled)
        .groupBy("hour")
        .agg(F.collect_list("block").alias("blocks"))
    )
    blocks_by_hour.createOrReplaceTempView("_blocks_by_hour")
    bucketed.createOrReplaceTempView("_timed_blocks")

    block_array_type = "ARRAY<STRUCT<ts: TIMESTAMP, number: BIGINT>>"
    definitions = {
        f"_last_block(blocks {block_array_type}, instant TIMESTAMP)": (
            "array_max(filter(blocks, block -> block.ts <= instant)).number"
        ),
        f"{BLOCK_LOOKUP_FUNCTION}(instant TIMESTAMP)": f"""_last_block(
            coalesce(
                (SELECT first(blocks) FROM _blocks_by_hour WHERE hour = {hour_bucket_sql("instant")}),
                array((SELECT max(block) FROM _timed_blocks))),
            instant)""",
    }
    for signature, body in definitions.items():
        blocks.sparkSession.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS BIGINT RETURN {body}"
        )
