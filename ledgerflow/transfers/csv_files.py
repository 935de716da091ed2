"""Parsing and validation of transfer CSV files with varying headers.

The input is one row per line: ``file_name``, ``line_no`` and ``line_text``. Fields are split on
commas, without quoting or trimming. Each file's header is joined to its lines, so the lines of a
large file stay distributed across tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.lookup import lookup_join
from ledgerflow.sources.transfer_files import (
    OPTIONAL_COLUMNS,
    REQUIRED_COLUMNS,
    COLUMN_ALIASES,
)
from ledgerflow.transfers.standardize import (
    STANDARD_COLUMNS,
    standardize,
    with_token_metadata,
)

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(Z| UTC|[+-]([01][0-9]|2[0-3]):[0-5][0-9])?\z"
)


def parse_timestamp(column: str) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` with an optional time zone (default UTC); null if invalid."""
    naive_seconds = (
        f"unix_seconds(try_cast(concat(left({column}, 19), 'Z') AS TIMESTAMP_LTZ))"
    )
    offset = (
        f"(int(substr({column}, 21, 2)) * 3600 + int(substr({column}, 24, 2)) * 60)"
    )
    signed_offset = f"CASE substr({column}, 20, 1) WHEN '+' THEN {offset} WHEN '-' THEN -{offset} ELSE 0 END"
    return F.when(
        F.expr(column).rlike(_TIMESTAMP_PATTERN),
        F.expr(f"timestamp_seconds({naive_seconds} - {signed_offset})"),
    )


def _parse_unsigned_int(column: str, max_digits: int) -> Column:
    return F.when(
        F.col(column).rlike(rf"\A[0-9]{{1,{max_digits}}}\z"),
        F.col(column).cast("bigint"),
    )


def _parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Split each line into columns using its file's ``header``; ``is_row`` flags data rows."""
    alias_cases = " ".join(
        f"WHEN '{alias}' THEN '{name}'" for name, alias in COLUMN_ALIASES.items()
    )
    columns = REQUIRED_COLUMNS + OPTIONAL_COLUMNS
    positions = ", ".join(
        f"int(array_position(names, '{name}')) - 1 AS {name}" for name in columns
    )
    headers = (
        lines.groupBy("file_name")
        .agg(F.expr("min(struct(line_no, coalesce(line_text, '') AS text)) AS first"))
        .selectExpr(
            "file_name",
            "first.line_no AS header_no",
            f"transform(split(first.text, ','), n -> CASE n {alias_cases} ELSE n END) AS names",
        )
        .selectExpr("file_name", "header_no", f"struct({positions}) AS header")
    )
    return (
        lookup_join(lines, headers, ["file_name"], "inner")
        .selectExpr("*", "split(line_text, ',') AS cells")
        .selectExpr(
            "file_name",
            "line_no",
            "header",
            "line_no != header_no AND coalesce(line_text, '') != '' AS is_row",
            *(f"nullif(get(cells, header.{name}), '') AS {name}" for name in columns),
        )
        .withColumn("decimals", _parse_unsigned_int("decimals", max_digits=2))
    )


def validate_csv_files(lines: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return each file's validation status: ``ok`` or the reason it cannot be standardized.

    A file fails with ``missing_columns`` if its header lacks a required column, and with
    ``unresolved_decimals`` if any row has neither its own decimals nor a configured token.
    """
    missing_sql = ", ".join(
        f"IF(max(header.{name}) < 0, '{name}', NULL)" for name in REQUIRED_COLUMNS
    )
    return (
        with_token_metadata(_parse_csv_lines(lines), tokens)
        .groupBy("file_name")
        .agg(
            F.expr("count_if(is_row) AS row_count"),
            F.expr(f"array_compact(array({missing_sql})) AS missing_columns"),
            F.expr("count_if(is_row AND decimals IS NULL) AS unresolved_rows"),
        )
        .selectExpr(
            "file_name",
            """CASE WHEN size(missing_columns) > 0 THEN 'missing_columns'
                    WHEN unresolved_rows > 0 THEN 'unresolved_decimals'
                    ELSE 'ok' END AS status""",
            "row_count",
            "missing_columns",
            "unresolved_rows",
        )
    )


def standardize_csv_files(
    lines: DataFrame, validation_results: DataFrame, tokens: DataFrame
) -> DataFrame:
    """Standardize the rows of the files that ``validate_csv_files`` marked ``ok``."""
    valid_files = validation_results.where("status = 'ok'").select("file_name")
    rows = _parse_csv_lines(lines).where("is_row")
    typed_rows = lookup_join(rows, valid_files, ["file_name"], "left_semi").withColumns(
        {
            "ts": parse_timestamp("ts"),
            "log_index": _parse_unsigned_int("log_index", max_digits=18),
            "block_number": _parse_unsigned_int("block_number", max_digits=18),
        }
    )
    return standardize(typed_rows, tokens).select(
        "file_name", "line_no", *STANDARD_COLUMNS
    )
