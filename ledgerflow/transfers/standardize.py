"""Conversion of raw transfers to the standard twelve-column schema."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.times import midnight, utc_date
from ledgerflow.operators.frames import (
    missing_columns,
    require_columns,
    with_optional_columns,
)
from ledgerflow.operators.sizing import broadcast_config
from ledgerflow.sources.transfer_files import (
    RAW_COLUMNS,
    REQUIRED_COLUMNS,
    COLUMN_ALIASES,
)

DEFAULT_CHAIN = "eth"
UNKNOWN_TOKEN = "unknown"
STANDARD_COLUMNS = (
    "ts",
    "chain",
    "tx_hash",
    "log_index",
    "token",
    "token_address",
    "from_addr",
    "to_addr",
    "amount_raw",
    "decimals",
    "amount_norm",
    "block_number",
)
# Maps column names in generic blockchain dumps to the raw schema.
DUMP_COLUMN_MAPPING = {
    "block_timestamp": "ts",
    "transaction_hash": "tx_hash",
    "from_address": "from_addr",
    "to_address": "to_addr",
    "value": "amount_raw",
}
# Row lineage columns, appended after the standard columns when present in the input.
LINEAGE_COLUMNS = ("source_file", "file_name", "line_no", "arrived_at")

# The largest 256-bit integer has 78 digits.
_INTEGER_AMOUNT_PATTERN = r"\A-?[0-9]{1,78}\z"


def with_token_metadata(raw: DataFrame, tokens: DataFrame) -> DataFrame:
    """Fill missing ``token`` and ``decimals`` values from the token configuration."""
    missing_names = missing_columns(raw, COLUMN_ALIASES)
    raw = raw.withColumnsRenamed({COLUMN_ALIASES[name]: name for name in missing_names})
    require_columns(raw, REQUIRED_COLUMNS, "the raw transfers")
    raw = with_optional_columns(
        raw,
        log_index="bigint",
        token_address="string",
        token="string",
        decimals="bigint",
    )
    token_lookup = tokens.selectExpr(
        "token_address AS _address", "symbol AS _token", "decimals AS _places"
    )
    return (
        raw.join(
            broadcast_config(token_lookup),
            F.expr("lower(token_address) = _address"),
            "left",
        )
        .withColumns(
            {
                "token": F.coalesce("token", "_token"),
                "decimals": F.coalesce("decimals", "_places"),
            }
        )
        .drop("_address", "_token", "_places")
    )


def standardize(
    raw: DataFrame,
    tokens: DataFrame,
    *,
    chain: str = DEFAULT_CHAIN,
    fallback_token: str = UNKNOWN_TOKEN,
    strict: bool = False,
) -> DataFrame:
    """Resolve token symbols, lowercase addresses and convert amounts from base units to tokens.

    A non-integer raw amount yields a null ``amount_norm``. Rows with unknown decimals are filtered
    out (see ``get_quarantined_rows``); in ``strict`` mode they fail the job instead.
    """
    has_decimals = F.expr("decimals IS NOT NULL")
    if strict:
        message = F.expr(
            "format_string('unknown decimals of %s in %s', token_address, tx_hash)"
        )
        has_decimals = F.when(has_decimals, True).otherwise(F.raise_error(message))
    amount = F.expr("double(amount_raw) / power(10, decimals)")
    return (
        with_token_metadata(raw, tokens)
        .where(has_decimals)
        .withColumns(
            {
                "chain": F.lit(chain),
                "token": F.coalesce("token", F.lit(fallback_token)),
                "token_address": F.lower("token_address"),
                "from_addr": F.lower("from_addr"),
                "to_addr": F.lower("to_addr"),
                "amount_norm": F.when(
                    F.col("amount_raw").rlike(_INTEGER_AMOUNT_PATTERN), amount
                ),
            }
        )
        .selectExpr(
            *STANDARD_COLUMNS,
            *(name for name in LINEAGE_COLUMNS if name in raw.columns),
        )
    )


def get_quarantined_rows(raw: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return the raw rows that ``standardize`` rejects, with their source file and ``reason``."""
    reason = "IF(token_address IS NULL, 'no_token_address', 'unknown_token') AS reason"
    unresolved = with_token_metadata(raw, tokens).where("decimals IS NULL")
    return unresolved.selectExpr(*RAW_COLUMNS, "source_file", reason)


def extract_stable_transfers(
    raw: DataFrame, tokens: DataFrame, start: date, chain: str = DEFAULT_CHAIN
) -> DataFrame:
    """Extract raw stablecoin transfers since ``start``, with ``chain``, ``token`` and ``date``."""
    stable_tokens = tokens.where("is_stable").selectExpr(
        "token_address AS _address", "symbol"
    )
    return (
        raw.withColumnsRenamed(DUMP_COLUMN_MAPPING)
        .where(F.col("ts") >= midnight(start))
        .join(
            broadcast_config(stable_tokens), F.expr("lower(token_address) = _address")
        )
        .select(
            F.lit(chain).alias("chain"),
            F.col("symbol").alias("token"),
            utc_date("ts").alias("date"),
            *RAW_COLUMNS,
        )
    )
