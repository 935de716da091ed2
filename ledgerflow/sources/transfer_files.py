"""Batch and streaming readers for raw transfer Parquet files."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.names import source_name
from ledgerflow.operators.actions import run_concurrently
from ledgerflow.operators.frames import create_literal_df
from ledgerflow.sources.files import literal_path, require_files, stream_files
from ledgerflow.sources.inputs import INPUT_SCHEMAS

# Columns required in every input file, and the aliases that some exports use for them.
REQUIRED_COLUMNS = (
    "ts",
    "tx_hash",
    "from_addr",
    "to_addr",
    "amount_raw",
    "block_number",
)
COLUMN_ALIASES = {"from_addr": "from", "to_addr": "to", "block_number": "block"}
OPTIONAL_COLUMNS = ("log_index", "token_address", "token", "decimals")
RAW_COLUMNS = (
    "ts",
    "tx_hash",
    "log_index",
    "token_address",
    "from_addr",
    "to_addr",
    "amount_raw",
    "block_number",
)

_FILE_SCHEMA = (
    "ts timestamp, tx_hash string, from_addr string, to_addr string, amount_raw string,"
    " block_number bigint, `from` string, `to` string, `block` bigint,"
    " log_index bigint, token_address string, token string, decimals bigint"
)


@dataclass(frozen=True)
class TransferBatch:
    """Rows and per-file content hashes of valid files, plus failure reasons for invalid files."""

    rows: DataFrame
    hashes: dict[str, str]
    failures: dict[str, str]


def content_hash(columns: Sequence[str] = RAW_COLUMNS) -> Column:
    """Return an aggregate checksum that is order-independent but sensitive to duplicates."""
    # xxhash64 skips nulls, so null flags distinguish the same value appearing in different columns.
    hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in columns)
    row_hash_sum = f"sum(CAST(xxhash64({hash_inputs}) AS DECIMAL(28,0)))"
    return F.expr(f"sha2(concat(count(*), ':', {row_hash_sum}), 256)")


def _coalesce_with_alias(column: str) -> str:
    return (
        f"coalesce({column}, `{COLUMN_ALIASES[column]}`)"
        if column in COLUMN_ALIASES
        else column
    )


def _select_raw_transfers(df: DataFrame, *extra_columns: Column) -> DataFrame:
    columns = (
        F.expr(f"{_coalesce_with_alias(c)} AS {c}")
        for c in REQUIRED_COLUMNS + OPTIONAL_COLUMNS
    )
    return df.select(
        *columns,
        source_name("_metadata.file_path").alias("source_file"),
        *extra_columns,
    )


def _scan(spark: SparkSession, files: Sequence[str], skip_damage: bool) -> DataFrame:
    reader = spark.read.schema(_FILE_SCHEMA).option("ignoreCorruptFiles", skip_damage)
    return reader.parquet(*map(literal_path, files))


def _compute_file_stats(
    spark: SparkSession, files: Sequence[str], skip_damage: bool
) -> DataFrame:
    """Return each file's readable row count, hash, and whether all required columns have data."""
    columns = (
        f"{_coalesce_with_alias(name)} AS {name}"
        for name in REQUIRED_COLUMNS + OPTIONAL_COLUMNS
    )
    return (
        _scan(spark, files, skip_damage)
        .selectExpr("_metadata.file_path", *columns)
        .groupBy("file_path")
        .agg(
            F.greatest(F.count("*"), *map(F.count, OPTIONAL_COLUMNS)).alias("count"),
            (F.least(*map(F.count, REQUIRED_COLUMNS)) > 0).alias("is_filled"),
            content_hash().alias("content_hash"),
        )
    )


def _find_readable_files(spark: SparkSession, files: Sequence[str]) -> list[Row]:
    """Return stats for the fully readable files. Takes a single pass if no file is corrupt."""
    try:
        return _compute_file_stats(spark, files, skip_damage=False).collect()
    except (Py4JJavaError, PySparkException):
        # A plain count uses the Parquet footers, while decoding stops at the first corrupt page.
        footer_counts = (
            _scan(spark, files, skip_damage=True).groupBy("_metadata.file_path").count()
        )
        return (
            _compute_file_stats(spark, files, skip_damage=True)
            .join(footer_counts, footer_counts.columns)
            .collect()
        )


def _diagnose_file(spark: SparkSession, uri: str) -> str | None:
    """Return the reason a file is invalid, or None if it is only empty or full of nulls."""
    try:
        file_columns = spark.read.parquet(literal_path(uri)).columns
        missing = [
            c
            for c in REQUIRED_COLUMNS
            if not {c, COLUMN_ALIASES.get(c)} & set(file_columns)
        ]
        if missing:
            return f"missing columns: {', '.join(missing)}"
        _scan(spark, [uri], skip_damage=False).write.format("noop").mode(
            "append"
        ).save()
    except (Py4JJavaError, PySparkException) as error:
        message = (
            error.java_exception.getMessage()
            if isinstance(error, Py4JJavaError)
            else error
        )
        return f"unreadable: {str(message).splitlines()[0]}"
    return None


def read_transfer_files(spark: SparkSession, files: Sequence[str]) -> TransferBatch:
    """Read the given files with the declared schema, accepting or rejecting each file in full.

    Files are validated in one distributed pass; only those that fail it are checked individually.
    The ``source_file`` column records the file each row came from.
    """
    readable_stats = _find_readable_files(spark, files) if files else []
    valid_files = {stats.file_path for stats in readable_stats if stats.is_filled}
    suspect_files = [uri for uri in files if uri not in valid_files]
    reasons = run_concurrently(
        spark, (partial(_diagnose_file, spark, uri) for uri in suspect_files)
    )
    failures = {
        uri: reason
        for uri, reason in zip(suspect_files, reasons, strict=True)
        if reason
    }
    readable_hashes = {stats.file_path: stats.content_hash for stats in readable_stats}
    hashes = {uri: readable_hashes.get(uri, "") for uri in files if uri not in failures}
    return TransferBatch(scan_transfer_files(spark, list(hashes)), hashes, failures)


def scan_transfer_files(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Read raw transfers from files that have already been validated."""
    if not files:
        return create_literal_df(spark, [], INPUT_SCHEMAS["raw_transfers"])
    return _select_raw_transfers(_scan(spark, files, skip_damage=False))


def read_transfer_batch_strict(spark: SparkSession, pattern: str) -> TransferBatch:
    """Read all matching files, raising ``ValueError`` with the reasons if any are invalid."""
    batch = read_transfer_files(spark, require_files(spark, pattern))
    if batch.failures:
        raise ValueError(
            "; ".join(f"{uri}: {reason}" for uri, reason in batch.failures.items())
        )
    return batch


def read_all_transfers(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the rows from ``read_transfer_batch_strict``."""
    return read_transfer_batch_strict(spark, pattern).rows


def stream_transfer_files(
    spark: SparkSession, pattern: str, files_per_batch: int
) -> DataFrame:
    """Read incoming files as a stream of raw transfers, using the declared schema.

    A row missing its timestamp, transaction hash or log index cannot be deduplicated, so it fails
    the stream. The stream can resume from that point once the file is fixed.
    """
    has_dedup_key = "ts IS NOT NULL AND tx_hash IS NOT NULL AND log_index IS NOT NULL"
    error_expr = (
        "raise_error('a row lacks ts, tx_hash or log_index in ' || source_file)"
    )
    arrived_at = F.expr("_metadata.file_modification_time AS arrived_at")
    rows = _select_raw_transfers(
        stream_files(spark, pattern, _FILE_SCHEMA, files_per_batch), arrived_at
    )
    return rows.where(f"IF({has_dedup_key}, true, {error_expr})")
