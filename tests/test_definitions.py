"""Check that every query with a SQL definition returns exactly the same rows as that SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from ledgerflow import definitions
from ledgerflow.catalog import get_all_queries
from tests.support.comparison import SqlDefinitions, assert_same_rows
from tests.support.rows import write_ledger

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in definitions.statements()]

# Maps each scenario to its (Spark session, data directory) fixture names.
SCENARIOS = {
    "sample": ("spark", "sample_dir"),
    "awkward": ("spark", "awkward_dir"),
    "large_plans": ("large_spark", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}
IGNORED_COLUMNS = ("content_hash", "schema_version")


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_ledger(tmp_path_factory.mktemp("empty"))


def _assert_matches_sql(
    name: str, spark: SparkSession, data_dir: str, sql: SqlDefinitions
) -> None:
    assert_same_rows(
        QUERIES[name](spark, data_dir).drop(*IGNORED_COLUMNS), sql.table(name)
    )


@pytest.fixture(scope="module")
def comparisons(
    request: pytest.FixtureRequest,
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since one query on small data leaves cores idle."""
    selected_cases = (
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    )
    futures, sql_by_dir = {}, {}
    pool = ThreadPoolExecutor(max_workers=5)
    for case in selected_cases:
        spark, data_dir = map(request.getfixturevalue, SCENARIOS[case["scenario"]])
        if data_dir not in sql_by_dir:
            sql_by_dir[data_dir] = SqlDefinitions(data_dir)
        future = pool.submit(
            _assert_matches_sql, case["name"], spark, data_dir, sql_by_dir[data_dir]
        )
        futures[case["scenario"], case["name"]] = future
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("scenario", SCENARIOS)
def test_query_matches_sql_definition(comparisons, scenario, name):
    comparisons[scenario, name].result()


def test_only_estimates_and_models_lack_sql_definitions():
    assert set(QUERIES) - set(QUERIES_WITH_SQL) == {
        "amount_quantiles",
        "flow_distinct_estimates",
        "random_preview",
        "peg_risk_model",
        "freeze_risk_model",
        "risk_model_explanations",
        "risk_model_quality",
        "signing_request_scores",
        "sql_guarded_run",
    }


@pytest.mark.parametrize("name", ["daily_flows", "risk_scores", "address_hub_rank"])
def test_standalone_sql_needs_only_the_input_tables(awkward_dir, expected, name):
    standalone_result = SqlDefinitions(awkward_dir).query(
        definitions.build_standalone_sql(name)
    )
    assert_same_rows(standalone_result, expected.table(name))


def test_every_sql_definition_returns_rows_on_edge_case_data(expected):
    assert [
        name for name in QUERIES_WITH_SQL if expected.table(name).num_rows == 0
    ] == []
