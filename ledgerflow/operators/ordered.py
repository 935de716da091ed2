"""Skew-tolerant window functions.

A window sorts all rows of a key in one task. That is fine for most keys, but not for hot keys such
as a price feed or a very active address. When a hot key exists, the rows are instead
range-partitioned into evenly sized slices. Each slice is scanned independently, and one row per
slice carries the state of its last key over to the next slice. Both plans return the same rows.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerflow.operators.folds import LATEST, Fold
from ledgerflow.operators.lookup import lookup_join
from ledgerflow.operators.sizing import is_small, sized
from ledgerflow.operators.skew import find_hot_keys
from ledgerflow.sources.scratch import materialize


def _cumulative_window(
    window: WindowSpec, last_row: int = Window.currentRow
) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, last_row)


@dataclass(frozen=True)
class OrderedFrame:
    """A DataFrame with a defined row order within each key. Create one with ``order_within_keys``.

    Methods take new columns as ``name="SQL expression"``; ``rows`` holds the result.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    sliced: bool

    def running(self, fold: Fold, /, *, reverse: bool = False, **columns: str) -> Self:
        """Add running aggregates from the key's first row (last if ``reverse``) to each row."""
        exprs = {name: F.expr(sql) for name, sql in columns.items()}
        if self.sliced:
            return replace(
                self, rows=self._scan_slices(fold, exprs, reverse, Window.currentRow)
            )
        window = _cumulative_window(
            Window.partitionBy(*self.keys).orderBy(*self._sort(reverse))
        )
        return self._add(
            {name: fold.over(expr, window) for name, expr in exprs.items()}
        )

    def previous(self, **columns: str) -> Self:
        """Add values from the key's previous row (lag), or null for its first row."""
        return self._neighbor(F.lag, columns, reverse=False)

    def following(self, **columns: str) -> Self:
        """Add values from the key's next row (lead), or null for its last row."""
        return self._neighbor(F.lead, columns, reverse=True)

    def total(self, **columns: str) -> Self:
        """Sum values over all rows of the key."""
        sums = {name: F.sum(F.expr(sql)) for name, sql in columns.items()}
        if not self.sliced:
            key_window = Window.partitionBy(*self.keys)
            return self._add(
                {name: total.over(key_window) for name, total in sums.items()}
            )
        # Wrap the keys in a struct for a null-safe join, matching how a window groups null keys.
        keyed = self.rows.withColumn(
            "_key", F.struct(F.lit(0).alias("_all"), *self.keys)
        )
        totals = keyed.groupBy("_key").agg(
            *(total.alias(name) for name, total in sums.items())
        )
        return replace(self, rows=lookup_join(keyed, totals, ["_key"]).drop("_key"))

    def derive(self, **columns: str) -> Self:
        """Add columns computed from the current row."""
        return self._add({name: F.expr(sql) for name, sql in columns.items()})

    def where(self, condition: str) -> Self:
        """Filter rows; later steps see only the matching rows."""
        return replace(self, rows=self.rows.where(condition))

    def runs(self, value_column: str) -> DataFrame:
        """Collapse consecutive equal values into ``effective_from``/``effective_to`` intervals.

        Each interval ends where the next one starts, and the key's last interval is open-ended.
        """
        (time_column,) = self.order
        return (
            self.previous(_before=value_column)
            .where(f"_before IS DISTINCT FROM {value_column}")
            .following(effective_to=time_column)
            .rows.selectExpr(
                *self.keys,
                value_column,
                f"{time_column} AS effective_from",
                "effective_to",
            )
        )

    def _add(self, columns: dict[str, Column]) -> Self:
        return replace(self, rows=self.rows.withColumns(columns))

    def _sort(self, reverse: bool) -> list[Column]:
        return [F.desc(name) if reverse else F.asc(name) for name in self.order]

    def _neighbor(
        self,
        offset_fn: Callable[[Column], Column],
        columns: Mapping[str, str],
        reverse: bool,
    ) -> Self:
        exprs = {name: F.expr(sql) for name, sql in columns.items()}
        if not self.sliced:
            window = Window.partitionBy(*self.keys).orderBy(*self.order)
            return self._add(
                {name: offset_fn(expr).over(window) for name, expr in exprs.items()}
            )
        packed = F.struct(*(expr.alias(name) for name, expr in exprs.items()))
        scanned = self._scan_slices(LATEST, {"_neighbor": packed}, reverse, last_row=-1)
        unpacked = scanned.withColumns(
            {name: F.col(f"_neighbor.{name}") for name in exprs}
        )
        return replace(self, rows=unpacked.drop("_neighbor"))

    def _scan_slices(
        self, fold: Fold, exprs: Mapping[str, Column], reverse: bool, last_row: int
    ) -> DataFrame:
        sort_columns = self._sort(reverse)
        slice_window = Window.partitionBy("_slice").orderBy(*self.keys, *sort_columns)
        key_window = Window.partitionBy("_slice", *self.keys).orderBy(*sort_columns)
        state = [
            fold.over(expr, _cumulative_window(key_window)).alias(name)
            for name, expr in exprs.items()
        ]
        partial_aggs = {
            name: fold.over(expr, _cumulative_window(key_window, last_row))
            for name, expr in exprs.items()
        }
        is_slice_end = F.lead("_slice").over(slice_window).isNull()
        # Spark resamples the range boundaries for every job, so the slices must be materialized.
        slices = materialize(
            self.rows.repartitionByRange(*self.keys, *sort_columns)
            .withColumn("_slice", F.spark_partition_id())
            .repartition("_slice")
            .withColumns(
                {"_end": F.when(is_slice_end, F.struct(*state)), **partial_aggs}
            )
        )

        carry_window = _cumulative_window(
            Window.partitionBy(*self.keys).orderBy("_slice")
        )
        carry_aggs = [
            fold.over(F.col(f"_end.{name}"), carry_window).alias(name) for name in exprs
        ]
        # One row per slice: the number of shuffle partitions bounds this window and broadcast.
        carry_states = slices.where("_end IS NOT NULL").select(
            F.lead("_slice").over(Window.orderBy("_slice")).alias("_into"),
            *(F.col(key).alias(f"_carry_{key}") for key in self.keys),
            F.struct(*carry_aggs).alias("_carry"),
        )
        join_conditions = [
            "_slice = _into",
            *(f"{key} <=> _carry_{key}" for key in self.keys),
        ]
        merged_aggs = {
            name: fold.merge(F.col(f"_carry.{name}"), F.col(name)) for name in exprs
        }
        return (
            slices.join(
                F.broadcast(carry_states), F.expr(" AND ".join(join_conditions)), "left"
            )
            .withColumns(merged_aggs)
            .drop("_slice", "_end", *carry_states.columns)
        )


def order_within_keys(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> OrderedFrame:
    """Order the rows of each key by the ``order`` columns, which must not produce ties.

    Null keys are treated as equal. Without keys, all rows form a single group.
    """
    df = sized(df)
    return OrderedFrame(
        df, keys, order, sliced=not is_small(df) and find_hot_keys(df, keys) is not None
    )
