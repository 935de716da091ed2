"""Data quality checks for transfers, from the raw files to the classified stage."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.functions.addresses import is_valid_address
from ledgerflow.operators.compact import pack_hex
from ledgerflow.operators.frames import union_all, with_optional_columns
from ledgerflow.sources.tables import SCHEMA_VERSION, STANDARDIZED_STAGE
from ledgerflow.sources.transfer_files import content_hash
from ledgerflow.transfers.identity import TRANSFER_KEY
from ledgerflow.transfers.standardize import STANDARD_COLUMNS, with_token_metadata

# Wrap the key in a struct so that keys with null fields are counted and nulls compare as equal.
_DISTINCT_KEY_COUNT_SQL = f"count(DISTINCT struct({', '.join(TRANSFER_KEY)}))"


def extent(ts_column: str = "ts") -> list[Column]:
    """Return aggregate expressions for the min and max timestamp and block number."""
    return [
        F.expr(f"{agg_name}({column}) AS {agg_name}_{suffix}")
        for suffix, column in (("ts", ts_column), ("block", "block_number"))
        for agg_name in ("min", "max")
    ]


def compare_stages(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Count each stage's files, rows, duplicates and rows lost relative to the ``raw`` stage."""
    counts = union_all(
        df.withColumn("tx_hash", pack_hex("tx_hash")).agg(
            F.lit(stage).alias("stage"),
            F.expr("count(DISTINCT source_file) AS file_count"),
            F.expr("count(*) AS row_count"),
            F.expr(f"{_DISTINCT_KEY_COUNT_SQL} AS distinct_logs"),
        )
        for stage, df in stages.items()
    )
    return counts.selectExpr(
        "*",
        "row_count - distinct_logs AS duplicate_rows",
        "max(IF(stage = 'raw', row_count, NULL)) OVER () - row_count AS rows_lost",
    ).selectExpr("*", "rows_lost = 0 AS equals_raw")


def _column_profiles(actual: Sequence[str], expected: Sequence[str]) -> Column:
    """Build an aggregate expression for an array with one profile per expected or actual column."""
    profiles = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(name not in actual).alias("is_missing"),
            F.expr(
                f"avg(int(`{name}` IS NULL))" if name in actual else "double(NULL)"
            ).alias("null_share"),
        )
        for name in dict.fromkeys([*expected, *actual])
    )
    return F.array(*profiles).alias("profiles")


def check_validity(standardized: DataFrame) -> DataFrame:
    """Summarize invalid amounts, malformed addresses, duplicates and the time range in one row.

    The last column, ``profiles``, holds the ``profile_columns`` results as an array. Missing
    columns are treated as null.
    """
    schema = StructType.fromDDL(STANDARDIZED_STAGE.schema)
    column_types = {field.name: field.dataType.simpleString() for field in schema}
    address_columns = {"token": "token_address", "from": "from_addr", "to": "to_addr"}
    return with_optional_columns(standardized, **column_types).agg(
        F.expr("count(*) AS row_count"),
        F.expr("count_if(amount_norm < 0) AS negative_amounts"),
        F.expr("count_if(amount_norm IS NULL) AS null_amounts"),
        *(
            F.count_if(~is_valid_address(column)).alias(f"bad_{role}_addresses")
            for role, column in address_columns.items()
        ),
        F.expr(f"count(*) - {_DISTINCT_KEY_COUNT_SQL} AS duplicate_rows"),
        F.expr("min(ts) AS min_ts"),
        F.expr("max(ts) AS max_ts"),
        F.expr("avg(int(ts IS NULL)) AS null_ts_share"),
        _column_profiles(standardized.columns, STANDARD_COLUMNS),
    )


def profile_columns(
    df: DataFrame, expected: tuple[str, ...] = STANDARD_COLUMNS
) -> DataFrame:
    """Report the presence and null rate of every expected or actual column."""
    return df.agg(_column_profiles(df.columns, expected)).select(F.inline("profiles"))


def find_duplicates(raw_transfers: DataFrame) -> DataFrame:
    """Find transfers loaded more than once, with the first source file that contains each."""
    return (
        raw_transfers.groupBy(*TRANSFER_KEY)
        .agg(
            F.min("source_file").alias("source_file"),
            F.min("ts").alias("ts"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
        .selectExpr("*", "copies - 1 AS surplus")
    )


def compute_label_coverage(labeled: DataFrame) -> DataFrame:
    """Compute the fraction of transfers with a labeled sender, a labeled receiver, or either."""
    return labeled.selectExpr(
        "count(*) AS row_count",
        "try_divide(count(from_type), count(*)) AS from_coverage",
        "try_divide(count(to_type), count(*)) AS to_coverage",
        "try_divide(count(coalesce(from_type, to_type)), count(*)) AS label_coverage",
    )


def get_most_frequent_classes(classified: DataFrame, size: int = 5) -> DataFrame:
    """Return the top ``size`` categories and the top ``size`` directions by row count."""
    rank_window = Window.partitionBy("column_name").orderBy(
        F.desc("row_count"), "class_value"
    )
    return (
        classified.groupBy("category", "direction")
        .count()
        .unpivot("count", ["category", "direction"], "column_name", "class_value")
        .groupBy("column_name", "class_value")
        .agg(F.sum("count").alias("row_count"))
        .withColumn("place", F.row_number().over(rank_window).cast("bigint"))
        .where(F.col("place") <= size)
        .select("column_name", "place", "class_value", "row_count")
    )


def describe_files(raw_transfers: DataFrame, tokens: DataFrame) -> DataFrame:
    """Build one manifest row per ``source_file``.

    Each row has the status, row counts, time and block ranges, content hash and schema version.
    """
    return (
        with_token_metadata(raw_transfers, tokens)
        .groupBy("source_file")
        .agg(
            F.expr("IF(count(decimals) = 0, 'failed', 'ok') AS status"),
            F.expr("count(*) AS row_count"),
            F.expr("count(decimals) AS good_rows"),
            F.expr("count(*) - count(decimals) AS quarantined_rows"),
            *extent(),
            content_hash().alias("content_hash"),
            F.lit(SCHEMA_VERSION).alias("schema_version"),
        )
    )


def sample_rows(df: DataFrame, size: int = 3, seed: int = 0) -> DataFrame:
    """Sample random rows from a Parquet table.

    The sample is deterministic for the same files and seed, regardless of cluster configuration.
    """
    sort_key = F.xxhash64(F.lit(seed), "_metadata.file_path", "_metadata.row_index")
    return (
        df.select("*", sort_key.alias("_lot")).orderBy("_lot").limit(size).drop("_lot")
    )
