"""Run user SQL only if it has a bounded date range and stays within a scan size limit.

The guard inspects Spark's query plan, so it sees every scan and the predicates that actually prune
it, regardless of subqueries, joins or how the predicates are written.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from enum import StrEnum

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

from ledgerflow.functions.times import Period
from ledgerflow.plans.views import VIEWS, extract_identifiers, prepare_query
from ledgerflow.sources.tables import ALL_TABLES
from ledgerflow.sources.warehouse import Warehouse

DEFAULT_MAX_BYTES = 5_000_000_000

_DATE_PARTITIONED_TABLES = {table.name for table in ALL_TABLES if table.is_by_day}
_REQUIRED_BOUNDS = frozenset({"first", "last"})
# The date range bounds each comparison sets when the date column is its left operand.
_BOUNDS_BY_OPERATOR = {
    "GreaterThan": {"first"},
    "GreaterThanOrEqual": {"first"},
    "LessThan": {"last"},
    "LessThanOrEqual": {"last"},
    "EqualTo": _REQUIRED_BOUNDS,
    "EqualNullSafe": _REQUIRED_BOUNDS,
    "In": _REQUIRED_BOUNDS,
    "InSet": _REQUIRED_BOUNDS,
}


class QueryStatus(StrEnum):
    """The outcome of validating a SQL statement."""

    OK = "ok"
    ESTIMATED = "estimated"
    NO_DATE_RANGE = "no_date_range"
    OVER_LIMIT = "over_limit"


@dataclass(frozen=True)
class GuardResult:
    """A query's status, estimated scan size and, if it is allowed to run, result ``rows``."""

    status: QueryStatus
    estimated_bytes: int | None = None
    rows: DataFrame | None = None


def _seq_to_list(sequence: JavaObject) -> list[JavaObject]:
    return [sequence.apply(index) for index in range(sequence.size())]


def _iter_file_scans(query: DataFrame) -> Iterator[JavaObject]:
    plan = query._jdf.queryExecution().optimizedPlan()
    planner = query.sparkSession._jsparkSession.sessionState().planner()
    for subplan in (plan, *_seq_to_list(plan.subqueriesAll())):
        for leaf in _seq_to_list(planner.plan(subplan).next().collectLeaves()):
            if leaf.getClass().getSimpleName() == "FileSourceScanExec":
                yield leaf


def _get_date_bounds(condition: JavaObject) -> set[str]:
    """Return the bounds (``first``, ``last``) that a predicate places on the ``date`` column."""
    operator = condition.nodeName()
    operands = _seq_to_list(condition.children())
    if operator in ("And", "Or"):
        left, right = map(_get_date_bounds, operands)
        return left | right if operator == "And" else left & right
    non_foldable = [operand for operand in operands if not operand.foldable()]
    columns = [
        expr.nodeName() == "AttributeReference" and expr.name().lower()
        for expr in non_foldable
    ]
    if operator not in _BOUNDS_BY_OPERATOR or columns != ["date"]:
        return set()
    bounds = _BOUNDS_BY_OPERATOR[operator]
    return set(
        bounds
        if non_foldable[0] is operands[0]
        else _REQUIRED_BOUNDS - bounds or bounds
    )


def _lacks_date_range(scan: JavaObject) -> bool:
    relation = scan.relation()
    # Spark cannot infer partition columns for a table with no files, so date is a data column there.
    table_name = relation.location().rootPaths().head().getName().partition(".")[0]
    if (
        list(relation.partitionSchema().fieldNames()) != ["date"]
        and table_name not in _DATE_PARTITIONED_TABLES
    ):
        return False
    conditions = _seq_to_list(scan.partitionFilters()) + _seq_to_list(
        scan.dataFilters()
    )
    return set().union(*map(_get_date_bounds, conditions)) != _REQUIRED_BOUNDS


def run_guarded(
    warehouse: Warehouse,
    statement: str,
    max_bytes: int = DEFAULT_MAX_BYTES,
    dry_run: bool = False,
    period: Period | None = None,
) -> GuardResult:
    """Validate a warehouse query without executing it. ``rows`` is set only for status ``OK``.

    Every scan of a date-partitioned table needs lower and upper ``date`` bounds, from the statement
    or from ``period``. Views always require ``period``. The estimate is the total size of the files
    to scan.
    """
    if period is None and not extract_identifiers(statement).isdisjoint(VIEWS):
        return GuardResult(QueryStatus.NO_DATE_RANGE)
    query = prepare_query(warehouse, statement, period)
    scans = list(_iter_file_scans(query))
    if any(map(_lacks_date_range, scans)):
        return GuardResult(QueryStatus.NO_DATE_RANGE)
    scan_bytes = sum(scan.selectedPartitions().totalFileSize() for scan in scans)
    if scan_bytes > max_bytes:
        return GuardResult(QueryStatus.OVER_LIMIT, scan_bytes)
    return (
        GuardResult(QueryStatus.ESTIMATED, scan_bytes)
        if dry_run
        else GuardResult(QueryStatus.OK, scan_bytes, query)
    )
