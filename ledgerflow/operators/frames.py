"""Helpers for creating, validating and combining DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_GRID_ENTRIES = 100_000


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small or empty DataFrame that has size statistics and needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def missing_columns(df: DataFrame, expected: Iterable[str]) -> list[str]:
    """Return the expected columns missing from ``df``, in the given order."""
    present = set(df.columns)
    return [name for name in expected if name not in present]


def require_columns(df: DataFrame, expected: Iterable[str], dataset_name: str) -> None:
    """Raise a ``ValueError`` listing any expected columns missing from ``df``."""
    if missing := missing_columns(df, expected):
        raise ValueError(f"missing columns in {dataset_name}: {', '.join(missing)}")


def with_optional_columns(df: DataFrame, **types: str) -> DataFrame:
    """Add any of the named columns missing from ``df`` as nulls of the given type."""
    missing = missing_columns(df, types)
    return df.selectExpr(
        "*", *(f"CAST(NULL AS {types[name]}) AS {name}" for name in missing)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR in a balanced tree that stays shallow for thousands of inputs."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    return any_of(conditions[::2]) | any_of(conditions[1::2])


def cross_join_config(calendar: DataFrame, config: DataFrame) -> DataFrame:
    """Cross join a calendar with a configuration table to build a report grid.

    The query fails if ``config`` has more than ``MAX_GRID_ENTRIES`` rows.
    """
    limit_error = F.raise_error(
        F.lit(f"a report grid takes at most {MAX_GRID_ENTRIES} entries")
    )
    config_rows = F.when(
        F.count("*") <= MAX_GRID_ENTRIES, F.collect_list(F.struct("*"))
    )
    entries = (
        config.limit(MAX_GRID_ENTRIES + 1)
        .agg(config_rows.otherwise(limit_error))
        .scalar()
    )
    return calendar.withColumn("_entries", entries).select(
        *calendar.columns, F.inline("_entries")
    )
