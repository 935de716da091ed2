"""Daily completeness and consistency checks for logs, blocks and features."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.times import Period, utc_date
from ledgerflow.operators.frames import union_all
from ledgerflow.operators.lookup import lookup_join
from ledgerflow.operators.sizing import sized
from ledgerflow.risk.features import filter_to_feature_period
from ledgerflow.transfers.identity import deduplicate_transfers


def _block_date() -> Column:
    return utc_date("block_timestamp_utc").alias("date")


def check_block_alignment(
    tables: Mapping[str, DataFrame], chain_blocks: DataFrame
) -> DataFrame:
    """Count rows with an unknown ``block_number`` or a mismatched ``ts``, per table and day."""
    block_refs = union_all(
        df.select(F.lit(name).alias("table_name"), "block_number", "ts")
        for name, df in tables.items()
    )
    ref_counts = sized(
        block_refs.groupBy(block_refs.columns).agg(F.count("*").alias("n"))
    )
    offset_sql = "abs(unix_micros(ts) - unix_micros(block_timestamp))"
    missing_block_sql = "block_timestamp IS NULL"
    return (
        lookup_join(ref_counts, chain_blocks, ["block_number"])
        .groupBy("table_name", utc_date("ts").alias("date"))
        .agg(
            F.expr("sum(n) AS row_count"),
            F.expr(f"sum(IF({missing_block_sql}, n, 0)) AS missing_block_rows"),
            F.expr(
                f"count(DISTINCT IF({missing_block_sql}, block_number, NULL)) AS missing_blocks"
            ),
            F.expr("sum(IF(ts != block_timestamp, n, 0)) AS time_mismatch_rows"),
            F.expr(f"max({offset_sql}) AS max_offset_micros"),
        )
    )


def compute_source_coverage(
    prices: DataFrame, swaps: DataFrame, freeze_events: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Count total and undecoded rows per log source for every day that has blocks or log rows."""
    sources = {
        "oracle": (prices, "price_scaled"),
        "pool": (swaps, "price_token1_per_token0"),
        "freeze": (freeze_events, "subject"),
    }
    null_flags = union_all(
        df.select(
            _block_date(),
            F.lit(source).alias("origin"),
            F.isnull(column).alias("is_null"),
        )
        for source, (df, column) in sources.items()
    ).unionByName(blocks.select(_block_date()), allowMissingColumns=True)
    return (
        null_flags.groupBy("date", "origin", "is_null")
        .count()
        .withColumn("source", F.explode(F.lit(list(sources))))
        .groupBy("date", "source")
        .agg(
            F.expr("sum(IF(origin = source, count, 0)) AS row_count"),
            F.expr("sum(IF(origin = source AND is_null, count, 0)) AS null_count"),
        )
        .withColumn("null_share", F.try_divide("null_count", "row_count"))
    )


def compute_symbol_coverage(prices: DataFrame) -> DataFrame:
    """Count prices with no feed symbol and list the configured feeds that reported, per day."""
    return prices.groupBy(_block_date()).agg(
        F.expr("count(*) AS row_count"),
        F.expr("count_if(symbol IS NULL) AS null_symbols"),
        F.expr("sort_array(collect_set(symbol)) AS symbols"),
    )


def compute_match_rates(
    features: DataFrame, transfers: DataFrame, period: Period
) -> DataFrame:
    """Compare daily feature and distinct transfer counts, and compute each feature's match rate."""
    period_transfers = filter_to_feature_period(transfers, period).withColumn(
        "date", utc_date("ts")
    )
    expected_counts = (
        deduplicate_transfers(period_transfers, "date").groupBy("date").count()
    )
    rate_conditions = {
        "sanctions_rate": "direct_sanctions_risk",
        "freeze_rate": "freeze_event_risk",
        "oracle_rate": "oracle_deviation_bps IS NOT NULL",
    }
    feature_stats = features.groupBy(_block_date()).agg(
        F.count("*").alias("feature_count"),
        *(
            F.expr(f"avg(int({condition})) AS {name}")
            for name, condition in rate_conditions.items()
        ),
    )
    return feature_stats.join(expected_counts, "date", "left").selectExpr(
        "date",
        "coalesce(count, 0) AS transfer_count",
        "feature_count",
        "count <=> feature_count AS counts_agree",
        *rate_conditions,
    )
