"""Compare reports that use no trained model with their reference SQL definitions."""

import duckdb
import pytest

from ledgerflow.llm import definitions, queries
from tests.support.comparison import assert_same_rows

SQL_DEFINITIONS = {
    queries.benchmark_contamination: definitions.BENCHMARK_CONTAMINATION,
    queries.url_verdicts: definitions.URL_VERDICTS,
    queries.repeated_words: definitions.REPEATED_WORDS,
    queries.near_duplicate_groups: definitions.NEAR_DUPLICATE_GROUPS,
}


@pytest.mark.parametrize("report", SQL_DEFINITIONS)
def test_report_matches_sql_definition(spark, sample_dir, report):
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "pages"):
        connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
    assert_same_rows(
        report(spark, sample_dir),
        connection.sql(SQL_DEFINITIONS[report]).to_arrow_table(),
    )
