"""Helpers for comparing Spark results with the reference SQL definitions."""

import math
from collections.abc import Iterable
from pathlib import Path
from threading import Lock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerflow import definitions
from ledgerflow.sources.inputs import INPUT_SCHEMAS

RELATIVE_TOLERANCE = 1e-9
# Columns computed by subtracting nearly equal doubles also need an absolute tolerance.
ABSOLUTE_TOLERANCES = {
    "gap_bps": 1e-6,
    "parity_gap_bps": 1e-6,
    "drift_bps": 1e-6,
    "volatility_30m": 1e-9,
}


class SqlDefinitions:
    """Run the SQL definitions in DuckDB on a directory of input tables, caching each result."""

    def __init__(self, data_dir: str | Path) -> None:
        self._database = duckdb.connect()
        self._lock = Lock()
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            self._database.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')"
            )

    def table(self, name: str) -> pa.Table:
        """Return the rows of a SQL definition or an input table."""
        if name not in INPUT_SCHEMAS:
            with self._lock:
                for table_name in [*definitions.resolve_dependencies(name), name]:
                    statement = definitions.statements()[table_name]
                    self._database.execute(
                        f"CREATE TABLE IF NOT EXISTS {table_name} AS {statement}"
                    )
        return self.query(f"FROM {name}")

    def query(self, sql: str) -> pa.Table:
        """Run a SQL statement against the input tables and the definitions materialized so far."""
        with self._lock:
            return self._database.sql(sql).to_arrow_table()


def _sort_rows(rows: Iterable[dict], float_columns: set[str]) -> list[dict]:
    def sort_key(row: dict) -> tuple:
        columns = sorted(row, key=lambda name: (name in float_columns, name))
        return tuple((row[name] is None, row[name]) for name in columns)

    return sorted(rows, key=sort_key)


def _values_match(column: str, left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        abs_tol = ABSOLUTE_TOLERANCES.get(column, 0.0)
        return math.isclose(left, right, rel_tol=RELATIVE_TOLERANCE, abs_tol=abs_tol)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, column order and rows match, ignoring row order."""
    actual_table, expected_table = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual_table.column_names == expected_table.column_names
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows, not {expected_table.num_rows}"
    float_columns = {
        field.name for field in actual_table.schema if pa.types.is_floating(field.type)
    }
    sorted_rows = (
        _sort_rows(table.to_pylist(), float_columns)
        for table in (actual_table, expected_table)
    )
    for row, expected_row in zip(*sorted_rows, strict=True):
        mismatches = {
            name: expected_row[name]
            for name in row
            if not _values_match(name, row[name], expected_row[name])
        }
        assert not mismatches, f"{row} should have {mismatches}"
