"""Sliding time-window aggregates with linear cost.

A sliding window frame re-aggregates its rows for every output row, and subtracting running totals
loses all precision after one very large value. Instead, time is split into buckets as long as the
span, so each span is a suffix of one bucket plus a prefix of the next. Prefixes come from a forward
scan of each bucket and suffixes from a backward scan, so no subtraction is needed.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.times import to_micros
from ledgerflow.operators.folds import Fold
from ledgerflow.operators.ordered import order_within_keys


@dataclass(frozen=True)
class Span:
    """The half-open interval ``(t - back, t + ahead]`` around a timestamp ``t``."""

    back: timedelta = timedelta(0)
    ahead: timedelta = timedelta(0)


def _scan_positions_sql(
    spans: Mapping[str, Span], time_column: str, for_probes: bool
) -> str:
    """Build a SQL generator that emits a row's bucket and position for both scans of each span."""
    micros = f"unix_micros({time_column})"
    positions = []
    for span_index, span in enumerate(spans.values()):
        width = to_micros(span.back + span.ahead)
        end = f"({micros} + {to_micros(span.ahead)})" if for_probes else micros
        start = f"({micros} - {to_micros(span.back)} + 1)" if for_probes else micros
        bucket = f"{end} - pmod({end}, {width})"
        suffix_bucket = f"{bucket} - {width}" if for_probes else bucket
        positions.append((2 * span_index, bucket, end))
        positions.append((2 * span_index + 1, suffix_bucket, f"-{start}"))
    structs = (
        f"struct({s} AS _scan, {b} AS _bucket, {p} AS _position)"
        for s, b, p in positions
    )
    return f"inline(array({', '.join(structs)}))"


def aggregate_sliding_windows(
    events: DataFrame,
    probes: DataFrame,
    on: Sequence[str],
    time_column: str,
    spans: Mapping[str, Span],
    fold: Fold,
) -> DataFrame:
    """Aggregate the key's events over each span for every distinct probe ``(*on, time_column)``.

    ``events`` has one row per ``(*on, time_column)``; its other columns are partial aggregates of
    ``fold``. Each is returned as ``<column>_<span name>``, which is null if the span has no events.
    """
    value_columns = [
        name for name in events.columns if name != time_column and name not in on
    ]
    bucketed_events = events.selectExpr(
        "*", "false AS _probe", _scan_positions_sql(spans, time_column, False)
    )
    bucketed_probes = (
        probes.select(*on, time_column)
        .distinct()
        .selectExpr(
            "*", "true AS _probe", _scan_positions_sql(spans, time_column, True)
        )
    )
    partial_aggs = (
        order_within_keys(
            bucketed_events.unionByName(bucketed_probes, allowMissingColumns=True),
            keys=[*on, "_scan", "_bucket"],
            order=["_position", "_probe"],
        )
        .running(fold, **{name: name for name in value_columns})
        .rows.where("_probe")
    )

    def merge_partial_aggs(column: str, span_index: int) -> Column:
        prefix_agg, suffix_agg = (
            F.expr(f"first(IF(_scan = {scan}, {column}, NULL), true)")
            for scan in (2 * span_index, 2 * span_index + 1)
        )
        return fold.merge(suffix_agg, prefix_agg)

    return partial_aggs.groupBy(*on, time_column).agg(
        *(
            merge_partial_aggs(column, span_index).alias(f"{column}_{name}")
            for column in value_columns
            for span_index, name in enumerate(spans)
        )
    )
