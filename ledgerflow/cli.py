"""Run ledgerflow's jobs, streams and queries."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.catalog import get_all_queries
from ledgerflow.functions.times import STUDY_PERIOD, Period
from ledgerflow.ledger import Ledger
from ledgerflow.plans import (
    backfill,
    checks,
    corrections,
    flows,
    intake,
    models,
    publish,
    risk_build,
    sql_guard,
)
from ledgerflow.plans.price_history import rebuild_price_history
from ledgerflow.plans.recluster import MAX_FILE_ROWS, recluster
from ledgerflow.plans.window_check import check_window
from ledgerflow.risk.features import subtract_months, select_training_rows
from ledgerflow.risk.signing import DEFAULT_THRESHOLD
from ledgerflow.session import build_session
from ledgerflow.sources import tables
from ledgerflow.sources.files import read_lines
from ledgerflow.sources.formats import WRITE_OPTIONS
from ledgerflow.sources.transfer_files import read_all_transfers
from ledgerflow.sources.warehouse import Warehouse
from ledgerflow.streaming import logs as log_streams
from ledgerflow.streaming import transfers as transfer_streams
from ledgerflow.streaming.settings import Arrivals
from ledgerflow.streaming.signing import start_signing_decisions
from ledgerflow.transfers.estimates import estimate_activity, build_activity_sketches

STREAMS = {
    "classified": transfer_streams.start_classifying,
    "daily-flows": transfer_streams.start_daily_flows,
    "outflows": transfer_streams.start_outflow_windows,
    "alerts": transfer_streams.start_risk_alerts,
    "freeze-snapshot": log_streams.start_freeze_snapshot,
    "latest-prices": log_streams.start_latest_prices,
    "log-intake": log_streams.start_log_intake,
    "signing": start_signing_decisions,
}
_STREAM_OPTIONS = {"freeze-snapshot": ["buckets"], "signing": ["threshold"]}
_DATE_PARTITIONED_TABLES = {
    table.name: table for table in tables.ALL_TABLES if table.is_by_day
}


@dataclass
class CommandContext:
    """Parsed CLI arguments and the resources lazily built from them."""

    args: argparse.Namespace

    @cached_property
    def spark(self) -> SparkSession:
        """The Spark session for this run."""
        return build_session(self.args.local)

    @cached_property
    def ledger(self) -> Ledger:
        """The input ledger from ``--start`` through ``--end``, defaulting to the study period."""
        start, end = self.args.start, self.args.end
        if end:
            period = Period(start or STUDY_PERIOD.start, end)
        else:
            period = Period.since(start) if start else STUDY_PERIOD
        return Ledger(
            self.spark, self._required("inputs"), period, dict(self.args.input)
        )

    @cached_property
    def warehouse(self) -> Warehouse:
        """The warehouse in the ``--warehouse`` directory."""
        return Warehouse(self.spark, self._required("warehouse"), self.args.format)

    @property
    def explicit_period(self) -> Period:
        """The period for commands that require both ``--start`` and ``--end``."""
        return Period(self._required("start"), self._required("end"))

    @property
    def optional_period(self) -> Period | None:
        """The requested period, or ``None`` (full history) if neither bound is given."""
        return self.explicit_period if self.args.start or self.args.end else None

    def deliver(self, result: DataFrame) -> None:
        """Write the result to a new ``--output`` directory if given, or show its first rows."""
        if self.args.output:
            result.write.save(
                self.args.output, self.args.format, **WRITE_OPTIONS[self.args.format]
            )
        else:
            result.show(self.args.rows, truncate=False)

    def _required(self, option: str) -> object:
        if getattr(self.args, option) is None:
            raise SystemExit(f"{self.args.command} needs --{option}")
        return getattr(self.args, option)


Handler = Callable[[CommandContext], int | None]
Argument = tuple[str, dict[str, object]]

_commands: list[tuple[str, Handler, Sequence[Argument]]] = []


def _argument(name: str, description: str, **settings: object) -> Argument:
    return name, {"help": description, **settings}


def _command(name: str, *arguments: Argument) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _commands.append((name, handler, arguments))
        return handler

    return register


def _parse_named_path(text: str) -> tuple[str, str]:
    name, path = text.split("=", 1)
    return name, path


def _parse_period(text: str) -> Period:
    return Period(*map(date.fromisoformat, text.split("..", 1)))


def _parse_utc_time(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


_NAMED_PATH_OPTIONS = {"type": _parse_named_path, "metavar": "NAME=PATH"}
_COMMON_ARGS = (
    _argument("--inputs", "folder of the input tables"),
    _argument(
        "--input",
        "read one input elsewhere",
        action="append",
        default=[],
        **_NAMED_PATH_OPTIONS,
    ),
    _argument("--warehouse", "folder of the stored tables"),
    _argument(
        "--format",
        "format of what is written",
        choices=WRITE_OPTIONS,
        default="parquet",
    ),
    _argument("--start", "first UTC day", type=date.fromisoformat),
    _argument("--end", "last UTC day", type=date.fromisoformat),
    _argument("--local", "run on this many local cores instead of a cluster", type=int),
)
_PATTERN_ARG = _argument("pattern", "a file, folder or glob")
_RESULT_ARGS = (
    _argument("--output", "new folder to write the result to"),
    _argument("--rows", "rows to show if nothing is written", type=int, default=20),
)
_MODEL_ARGS = (
    _argument("model", "which model", choices=models.EXPERIMENTS),
    _argument(
        "--since",
        "first day",
        type=date.fromisoformat,
        default=models.DEFAULT_TEST_START,
    ),
)


@_command("queries")
def _cmd_list_queries(_run: CommandContext) -> None:
    """List the built-in queries."""
    for name, query in get_all_queries().items():
        print(f"{name:<28}{query.__doc__}")


@_command(
    "query", _argument("name", "a name from the command 'queries'"), *_RESULT_ARGS
)
def _cmd_query(run: CommandContext) -> None:
    """Run a built-in query with its default parameters."""
    if run.args.name not in get_all_queries():
        raise SystemExit(f"there is no query {run.args.name}")
    if run.args.input or run.args.start or run.args.end:
        raise SystemExit(
            "ready-made queries take only --inputs, not --input, --start or --end"
        )
    run.deliver(get_all_queries()[run.args.name](run.spark, run.ledger.data_dir))


@_command(
    "sql",
    _argument(
        "statement", "a Spark SQL query, or @ and the path of a file that holds one"
    ),
    _argument(
        "--max-bytes", "most to read", type=int, default=sql_guard.DEFAULT_MAX_BYTES
    ),
    _argument("--dry-run", "only estimate the bytes", action="store_true"),
    *_RESULT_ARGS,
)
def _cmd_sql(run: CommandContext) -> int:
    """Query stored tables and views; exit with 1 if there is no date range or the scan is too large."""
    args = run.args
    sql = (
        Path(args.statement[1:]).read_text()
        if args.statement[:1] == "@"
        else args.statement
    )
    result = sql_guard.run_guarded(
        run.warehouse, sql, args.max_bytes, args.dry_run, run.optional_period
    )
    size_suffix = (
        "" if result.estimated_bytes is None else f": {result.estimated_bytes:,} bytes"
    )
    print(f"{result.status}{size_suffix}")
    if result.rows:
        run.deliver(result.rows)
    return (
        0
        if result.status in (sql_guard.QueryStatus.OK, sql_guard.QueryStatus.ESTIMATED)
        else 1
    )


@_command("export")
def _cmd_export(run: CommandContext) -> None:
    """Export raw stablecoin transfers, partitioned by chain, token and date."""
    publish.export_transfers(run.ledger, run.warehouse)


@_command(
    "standardize",
    _PATTERN_ARG,
    _argument("--strict", "fail on unknown tokens", action="store_true"),
)
def _cmd_standardize(run: CommandContext) -> None:
    """Run only the standardization stage on Parquet transfer files."""
    flows.standardize_files(
        run.ledger, run.warehouse, run.args.pattern, run.args.strict
    )


@_command("relabel")
def _cmd_relabel(run: CommandContext) -> None:
    """Label, classify and aggregate the stored standardized transfers."""
    flows.relabel(run.ledger, run.warehouse)


@_command(
    "flows",
    _PATTERN_ARG,
    _argument("--first-files", "make a trial run, stored apart", type=int),
)
def _cmd_flows(run: CommandContext) -> None:
    """Build all stages and the daily flows from Parquet transfer files."""
    flows.run_flows(run.ledger, run.warehouse, run.args.pattern, run.args.first_files)


@_command(
    "incremental",
    _PATTERN_ARG,
    _argument("--limit", "take at most this many files", type=int),
    _argument("--reset", "start the totals anew", action="store_true"),
)
def _cmd_incremental(run: CommandContext) -> None:
    """Incrementally load unprocessed transfer files into the stages and the daily flows."""
    args = run.args
    flows.run_incremental_flows(
        run.ledger, run.warehouse, args.pattern, args.limit, args.reset
    )


@_command(
    "csv", _argument("pattern", "files to take in; else retry the rejected", nargs="?")
)
def _cmd_csv(run: CommandContext) -> None:
    """Standardize CSV transfer files using each file's own header."""
    pattern = run.args.pattern
    rejected_table = tables.CSV_REJECTED_LINES
    lines = (
        read_lines(run.spark, pattern)
        if pattern
        else run.warehouse.read(rejected_table)
    )
    intake.ingest_csv_files(run.warehouse, lines, run.ledger.tokens)


@_command(
    "check",
    _PATTERN_ARG,
    _argument(
        "--sample", "files to reconcile", type=int, default=checks.DEFAULT_SAMPLE_FILES
    ),
)
def _cmd_check(run: CommandContext) -> None:
    """Print data quality reports for the stages and daily flows built from the given raw files."""
    reports = checks.check_outputs(run.warehouse, run.args.pattern, run.args.sample)
    for title, report in reports.items():
        print(title)
        report.show(truncate=False)


@_command(
    "publish",
    _argument("--only", "tables to load", nargs="+", choices=publish.PUBLISHED_TABLES),
)
def _cmd_publish(run: CommandContext) -> None:
    """Load the stored stages and daily flows into date-partitioned tables."""
    table_names = run.args.only or publish.PUBLISHED_TABLES
    publish.publish(
        run.warehouse, publish.read_stored_outputs(run.warehouse), table_names
    )


@_command("merge-late", _PATTERN_ARG)
def _cmd_merge_late(run: CommandContext) -> None:
    """Merge late-arriving or corrected transfer files into the published tables and the stages."""
    print(
        "reloaded:",
        *corrections.merge_late_files(run.ledger, run.warehouse, run.args.pattern),
    )


@_command("retry-quarantine")
def _cmd_retry_quarantine(run: CommandContext) -> None:
    """Reprocess quarantined transfers whose token is now configured, updating all tables."""
    print("recovered:", corrections.retry_quarantine(run.ledger, run.warehouse))


@_command("restate-labels", *_RESULT_ARGS)
def _cmd_restate_labels(run: CommandContext) -> None:
    """Apply the current labels to the published history and show the affected flows."""
    run.deliver(
        corrections.restate_labels(run.ledger, run.warehouse).where(
            "rows_in + rows_out > 0"
        )
    )


@_command(
    "recluster",
    _argument(
        "table", "a table that is stored by day", choices=_DATE_PARTITIONED_TABLES
    ),
    _argument(
        "--max-file-rows", "rows that a file may hold", type=int, default=MAX_FILE_ROWS
    ),
)
def _cmd_recluster(run: CommandContext) -> None:
    """Compact date partitions fragmented by appends, optionally from --start through --end."""
    table = _DATE_PARTITIONED_TABLES[run.args.table]
    max_file_rows = run.args.max_file_rows
    print(
        "rewritten:",
        *recluster(run.warehouse, table, run.optional_period, max_file_rows),
    )


@_command(
    "read",
    _argument(
        "table", "a table that is stored by day", choices=_DATE_PARTITIONED_TABLES
    ),
    *_RESULT_ARGS,
)
def _cmd_read(run: CommandContext) -> None:
    """Read a date-partitioned table from --start through --end (both required)."""
    run.deliver(
        run.warehouse.read_period(
            _DATE_PARTITIONED_TABLES[run.args.table], run.explicit_period
        )
    )


@_command(
    "estimate",
    _argument("pattern", "new files to summarize first", nargs="?"),
    *_RESULT_ARGS,
)
def _cmd_estimate(run: CommandContext) -> None:
    """Estimate distinct transactions and addresses from the stored sketches."""
    if run.args.pattern:
        transfers = run.ledger.standardize_raw(
            read_all_transfers(run.spark, run.args.pattern)
        )
        run.warehouse.replace_partitions(
            tables.ACTIVITY_SKETCHES, build_activity_sketches(transfers)
        )
    run.deliver(estimate_activity(run.warehouse.read(tables.ACTIVITY_SKETCHES)))


@_command("whitelist")
def _cmd_whitelist(run: CommandContext) -> None:
    """Validate the pool entries and overwrite the stored whitelist."""
    intake.publish_whitelist(run.warehouse, run.ledger.whitelist)


@_command("proxy-timeline")
def _cmd_proxy_timeline(run: CommandContext) -> None:
    """Overwrite the oracle proxy timeline, using the full history or --start through --end."""
    run.warehouse.replace(
        tables.PROXY_TIMELINE, run.ledger.proxy_timeline(run.optional_period)
    )


@_command(
    "sanctions",
    _argument(
        "lists",
        "the downloaded CSV file of each list",
        nargs="+",
        **_NAMED_PATH_OPTIONS,
    ),
    _argument(
        "--collected-at", "time of the download; now by default", type=_parse_utc_time
    ),
)
def _cmd_sanctions(run: CommandContext) -> None:
    """Merge one download of the sanctions lists into the sanctions dimension."""
    collected_at = run.args.collected_at or datetime.now(UTC)
    lines = intake.read_sanction_downloads(
        run.spark, dict(run.args.lists), collected_at
    )
    intake.ingest_sanctions(run.warehouse, lines)


@_command(
    "risk-build",
    _argument(
        "--skip", "steps to leave out", nargs="+", choices=risk_build.STEPS, default=[]
    ),
    _argument(
        "--published", "use the published classified transfers", action="store_true"
    ),
)
def _cmd_risk_build(run: CommandContext) -> int:
    """Build the dimensions, log extracts, prices and features; exit with 1 if a table failed."""
    args = run.args
    report = risk_build.build_risk_tables(
        run.ledger, run.warehouse, args.skip, args.published
    )
    report.show(truncate=False)
    return 0 if report.where("status = 'failed'").isEmpty() else 1


@_command(
    "backfill",
    _argument(
        "slices",
        "whole days to load, in order",
        nargs="+",
        type=_parse_period,
        metavar="FIRST..LAST",
    ),
    _argument("--sources", "what to load", nargs="+", choices=backfill.SOURCES),
    _argument(
        "--redo",
        "also load the slices that are recorded as finished",
        action="store_true",
    ),
)
def _cmd_backfill(run: CommandContext) -> None:
    """Backfill the raw log layer in date slices, each overwriting only its own partitions."""
    sources = run.args.sources or backfill.SOURCES
    backfill.backfill(
        run.ledger, run.warehouse, run.args.slices, sources, run.args.redo
    )


@_command("price-history")
def _cmd_price_history(run: CommandContext) -> None:
    """Rebuild all prices from the proxy timeline, and revalue the swaps."""
    rebuild_price_history(run.ledger, run.warehouse)


@_command("check-window", _argument("token", "a token symbol"), *_RESULT_ARGS)
def _cmd_check_window(run: CommandContext) -> int:
    """Build one token and date range in isolation; list and fail on differences from the full build."""
    period = run.explicit_period
    full_build = run.warehouse.read_period(tables.RISK_FEATURES, period)
    result = check_window(run.ledger, run.warehouse, run.args.token, period, full_build)
    result.report.orderBy("date").show(len(period.days()), truncate=False)
    if not result.passed:
        run.deliver(result.differences)
    return 0 if result.passed else 1


@_command(
    "training-set",
    _argument("token", "a token symbol"),
    _argument("--category", "keep only this category"),
    _argument("--months-back", "instead of --start and --end", type=int),
    _argument(
        "--run-time",
        "what the months count back from; now by default",
        type=_parse_utc_time,
    ),
)
def _cmd_training_set(run: CommandContext) -> None:
    """Overwrite the training table with a subset of the stored features."""
    args = run.args
    now = run.args.run_time or datetime.now(UTC)
    time_range = (
        subtract_months(now, args.months_back)
        if args.months_back
        else run.explicit_period
    )
    features = run.warehouse.read(tables.RISK_FEATURES)
    training_set = select_training_rows(features, args.token, time_range, args.category)
    run.warehouse.replace(tables.TRAINING_SET, training_set)


@_command("train", *_MODEL_ARGS)
def _cmd_train(run: CommandContext) -> None:
    """Train a model on examples before --since, save it, and evaluate it on the rest."""
    experiment = models.EXPERIMENTS[run.args.model](run.ledger, run.args.since)
    models.train_and_evaluate(run.warehouse, experiment)


@_command(
    "score",
    *_MODEL_ARGS,
    *_RESULT_ARGS,
    _argument("--explain", "per feature", action="store_true"),
)
def _cmd_score(run: CommandContext) -> None:
    """Score examples from --since onward with the saved model."""
    model = models.load_model(run.warehouse, run.args.model)
    experiment = models.EXPERIMENTS[run.args.model](run.ledger, run.args.since)
    if run.args.explain:
        run.deliver(model.explain(experiment.test, experiment.key))
    else:
        run.deliver(model.score(experiment.test).select(*experiment.key, "score"))


@_command(
    "stream",
    _argument("name", "which stream", choices=STREAMS),
    _PATTERN_ARG,
    _argument("--interval", "such as '1 minute'; without it, drain the files and end"),
    _argument(
        "--files-per-batch",
        "bounds a batch",
        type=int,
        default=Arrivals.files_per_batch,
    ),
    _argument(
        "--buckets", "of the freeze snapshot", type=int, default=tables.SNAPSHOT_BUCKETS
    ),
    _argument(
        "--threshold",
        "score at which signing warns",
        type=float,
        default=DEFAULT_THRESHOLD,
    ),
)
def _cmd_stream(run: CommandContext) -> None:
    """Run a streaming query that updates a table as Parquet transfer or log files arrive."""
    stream_config = Arrivals(
        run.args.pattern, run.args.files_per_batch, run.args.interval
    )
    ledger = run.ledger
    if not run.args.end:
        ledger = replace(ledger, period=Period.since(ledger.period.start))
    options = {
        name: getattr(run.args, name) for name in _STREAM_OPTIONS.get(run.args.name, [])
    }
    STREAMS[run.args.name](
        ledger, run.warehouse, stream_config, **options
    ).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each registered command."""
    parser = argparse.ArgumentParser(prog="ledgerflow", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, handler, arguments in _commands:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for argument, settings in (*arguments, *_COMMON_ARGS):
            subparser.add_argument(argument, **settings)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgerflow").setLevel(logging.INFO)
    return args.handler(CommandContext(args)) or 0
