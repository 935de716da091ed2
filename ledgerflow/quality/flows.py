"""Reconciliation and completeness checks for the daily flows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.frames import cross_join_config
from ledgerflow.operators.lookup import lookup_join
from ledgerflow.operators.sizing import sized
from ledgerflow.transfers.classify import Category, Direction
from ledgerflow.transfers.flows import FLOW_KEY
from ledgerflow.transfers.identity import get_stable_tokens

# Compare amounts with an absolute plus a relative tolerance to allow for rounding error.
_TOLERANCE_SQL = "(1e-6 + 1e-9 * abs(total_amount_agg))"


def select_first_files(df: DataFrame, num_files: int) -> DataFrame:
    """Return the rows from the first ``num_files`` files in ``source_file`` order."""
    first_files = (
        df.select("source_file").distinct().orderBy("source_file").limit(num_files)
    )
    return lookup_join(df, first_files, ["source_file"], "left_semi")


def reconcile(sample_flows: DataFrame, totals: DataFrame) -> DataFrame:
    """Reconcile flows recomputed from a sample of files against the totals for all files.

    Differences are allowed because the sample is a subset. A sample count or amount that exceeds
    its total is a violation.
    """
    calculated = sample_flows.withColumnsRenamed(
        {"tx_count": "tx_count_calc", "total_amount": "total_amount_calc"}
    )
    aggregated = totals.withColumnsRenamed(
        {"tx_count": "tx_count_agg", "total_amount": "total_amount_agg"}
    )
    diff_sql = "total_amount_calc - total_amount_agg"
    return calculated.join(aggregated, list(FLOW_KEY), "left").selectExpr(
        *FLOW_KEY,
        "tx_count_calc",
        "tx_count_agg",
        "total_amount_calc",
        "total_amount_agg",
        "tx_count_agg IS NULL AS missing",
        f"(tx_count_calc != tx_count_agg OR abs({diff_sql}) > {_TOLERANCE_SQL}) IS TRUE AS differs",
        f"(tx_count_calc > tx_count_agg OR {diff_sql} > {_TOLERANCE_SQL}) IS TRUE AS violation",
    )


def summarize_reconciliation(reconciled: DataFrame) -> DataFrame:
    """Return one row with counts of checked keys, differences, missing keys and violations."""
    return reconciled.selectExpr(
        "count(*) AS checked_keys",
        "count_if(differs) AS differences",
        "count_if(missing) AS missing_keys",
        "count_if(violation) AS violations",
    )


def count_combination_days(flows: DataFrame) -> DataFrame:
    """Rank each (token, category, direction) combination by its number of days with flows.

    There are at most 35 combinations per token.
    """
    group_keys = ("token", "category", "direction")
    rank = F.row_number().over(Window.orderBy(F.desc("days"), *group_keys))
    day_counts = flows.groupBy(*group_keys).agg(F.count("*").alias("days"))
    return day_counts.withColumn("place", rank.cast("bigint"))


def find_missing_combinations(flows: DataFrame, tokens: DataFrame) -> DataFrame:
    """Find the (date, stablecoin, category, direction) combinations that have no flow.

    Only dates with at least one flow are checked.
    """
    join_keys = ["date", "token", "category", "direction"]
    observed = sized(flows.select(join_keys))
    return (
        cross_join_config(
            observed.select("date").distinct(),
            get_stable_tokens(tokens).select("token"),
        )
        .withColumn(
            "category", F.explode(F.lit([category.value for category in Category]))
        )
        .withColumn(
            "direction", F.explode(F.lit([direction.value for direction in Direction]))
        )
        .join(observed, join_keys, "left_anti")
    )
