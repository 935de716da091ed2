"""Exact ranks, quantiles and top-N queries."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.folds import SUM
from ledgerflow.operators.lookup import lookup_join
from ledgerflow.operators.ordered import order_within_keys


def compute_value_ranks(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Rank each key's distinct values, counting lower rows (``smaller``) and all rows (``peers``)."""
    counts = df.groupBy(*keys, value_column).agg(F.count("*").alias("_rows"))
    ranked = (
        order_within_keys(counts, keys, [value_column])
        .running(SUM, _through="_rows")
        .total(peers="_rows")
    )
    return ranked.rows.selectExpr(
        *keys, value_column, "_through - _rows AS smaller", "peers"
    )


def exact_quantile(
    df: DataFrame, keys: Sequence[str], value_column: str, probability: float
) -> DataFrame:
    """Return the count ``n`` and exact ``quantile`` of the non-null values of each non-null key.

    The quantile is the k-th smallest value, where k = ``ceil(probability * n)``. The first pass
    counts the values in logarithmic bins about 1% wide, and the second sorts only the bin that
    contains the k-th value.
    """
    if not 0 < probability <= 1:
        raise ValueError(f"the share must be above 0 and at most 1, not {probability}")
    numerator, denominator = Fraction(str(probability)).as_integer_ratio()
    double_sql = f"double({value_column})"
    binned = df.where(f"{value_column} IS NOT NULL").selectExpr(
        *keys,
        value_column,
        f"floor(100 * signum({double_sql}) * log1p(abs({double_sql}))) AS _bin",
    )

    # The range of doubles limits each key to about 140,000 bins.
    key_window = Window.partitionBy(*keys)
    target_bins = (
        binned.groupBy(*keys, "_bin")
        .agg(F.count("*").alias("_rows"))
        .withColumns(
            {
                "_through": F.sum("_rows").over(key_window.orderBy("_bin")),
                "n": F.sum("_rows").over(key_window),
            }
        )
        .selectExpr(
            "*",
            f"(n * {numerator} + {denominator - 1}) div {denominator} - _through + _rows AS _k",
        )
        .where("_k BETWEEN 1 AND _rows")
        .select(*keys, "_bin", "_k", "n")
    )

    candidates = (
        lookup_join(binned, target_bins, [*keys, "_bin"], "inner")
        .groupBy(*keys, "n", "_k", value_column)
        .agg(F.count("*").alias("_rows"))
    )
    return (
        order_within_keys(candidates, keys, [value_column])
        .running(SUM, _through="_rows")
        .rows.where("_through - _rows < _k AND _k <= _through")
        .selectExpr(*keys, "n", f"{value_column} AS quantile")
    )


def top_n(df: DataFrame, limit: int, *order: Column | str) -> DataFrame:
    """Return the first ``limit`` rows in the given order, prepending a 1-based ``place`` column."""
    row_number = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return df.orderBy(*order).limit(limit).select(row_number.alias("place"), "*")
