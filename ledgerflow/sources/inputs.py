"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerflow.operators.frames import require_columns

INPUT_SCHEMAS = {
    "raw_transfers": (
        "tx_hash string, log_index bigint, ts timestamp, block_number bigint, token_address string,"
        " from_addr string, to_addr string, amount_raw string, source_file string"
    ),
    "transfer_csv_lines": "file_name string, line_no bigint, line_text string",
    "event_logs": (
        "transaction_hash string, log_index bigint, block_number bigint,"
        " block_timestamp timestamp, address string, topics array<string>, data string"
    ),
    "chain_blocks": "block_number bigint, block_timestamp timestamp",
    "address_labels": (
        "address string, label string, type string, source string, updated_at timestamp"
    ),
    "sanction_lines": "list_name string, collected_at timestamp, line_no bigint, line_text string",
    "pool_readings": (
        "reading_id bigint, pool_address string, observed_at timestamp,"
        " virtual_price decimal(28,18)"
    ),
    "token_configs": (
        "token_address string, symbol string, alt_symbol string, decimals bigint,"
        " feed_symbol string, is_stable boolean, can_freeze boolean"
    ),
    "oracle_feeds": "aggregator string, symbol string, decimals bigint, proxy string",
    "pool_configs": (
        "source_key string, address string, fee bigint, token0 string, decimals0 bigint,"
        " token1 string, decimals1 bigint"
    ),
    "event_topics": "topic0 string, event_kind string, policy_action string",
}

# Required columns of manually maintained tables, which may also be supplied as CSV.
MANUAL_INPUT_COLUMNS = {
    "address_labels": ("address", "label"),
    "token_configs": ("token_address", "symbol", "decimals", "is_stable", "can_freeze"),
    "oracle_feeds": ("aggregator", "symbol", "proxy"),
    "pool_configs": ("source_key", "address", "token0", "token1"),
    "event_topics": ("topic0", "event_kind"),
}


def _conform_to_schema(df: DataFrame, name: str, path: str) -> DataFrame:
    require_columns(df, MANUAL_INPUT_COLUMNS[name], path)
    return df.to(StructType.fromDDL(INPUT_SCHEMAS[name]))


def _read_manual_csv(spark: SparkSession, name: str, path: str) -> DataFrame:
    column_types = {
        field.name: field.dataType for field in StructType.fromDDL(INPUT_SCHEMAS[name])
    }
    reader = spark.read.options(
        header=True, escape='"', timeZone="UTC", mode="FAILFAST"
    )
    file_schema = StructType()
    for column in reader.csv(path).columns:
        file_schema.add(column, column_types.get(column, "string"))
    return reader.csv(path, file_schema)


def read_input(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read the input table ``name`` with its declared schema, from Parquet or a ``.csv`` path.

    Required columns are validated for CSV inputs, and for address labels in either format.
    """
    if path.endswith(".csv"):
        if name not in MANUAL_INPUT_COLUMNS:
            raise ValueError(f"{name} must be stored as Parquet, not as {path}")
        return _conform_to_schema(_read_manual_csv(spark, name, path), name, path)
    if name == "address_labels":
        return _conform_to_schema(spark.read.parquet(path), name, path)
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(path)
