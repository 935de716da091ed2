"""Aggregates with mergeable partial results, so a long scan can be split at any point.

Null represents the empty state in all of them.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Fold:
    """A mergeable aggregate.

    ``over`` combines the partial results in a window; ``merge`` combines two in order.
    """

    over: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


SUM = Fold(
    over=lambda value, window: F.sum(value).over(window),
    merge=lambda earlier, later: F.coalesce(earlier + later, earlier, later),
)

LATEST = Fold(
    over=lambda value, window: F.last(value, ignorenulls=True).over(window),
    merge=lambda earlier, later: F.coalesce(later, earlier),
)


def aggregate_moments(value: str) -> Column:
    """Aggregate values into a ``MOMENTS`` state: count, mean and sum of squared deviations."""
    as_double = f"double({value})"
    # Clamp so the mean of identical values is exact despite rounding error in their sum.
    mean = f"least(greatest(avg({as_double}), min({as_double})), max({as_double}))"
    return F.expr(
        f"struct(double(count({as_double})) AS n, {mean} AS mean,"
        f" var_pop({as_double}) * count({as_double}) AS squares)"
    )


def sample_stddev(moments: str) -> Column:
    """Compute the sample standard deviation from moments, or null for fewer than two values."""
    return F.expr(f"sqrt(try_divide(greatest({moments}.squares, 0), {moments}.n - 1))")


def _moments_struct(n: Column, mean: Column, sum_squares: Column) -> Column:
    return F.when(
        n > 0, F.struct(n.alias("n"), mean.alias("mean"), sum_squares.alias("squares"))
    )


def _moments_over(part: Column, window: WindowSpec) -> Column:
    # Shift by a value in the window to avoid catastrophic cancellation when large prices change
    # only slightly.
    shift = F.first(part["mean"], ignorenulls=True).over(window)
    weight, delta = part["n"], part["mean"] - shift
    n = F.sum(weight).over(window)
    sum_deltas = F.sum(weight * delta).over(window)
    sum_squares = F.sum(part["squares"] + weight * delta * delta).over(window)
    return _moments_struct(
        n, shift + sum_deltas / n, sum_squares - sum_deltas * sum_deltas / n
    )


def _merge_moments(earlier: Column, later: Column) -> Column:
    n = earlier["n"] + later["n"]
    delta = later["mean"] - earlier["mean"]
    mean_shift = delta * later["n"] / n
    sum_squares = (
        earlier["squares"] + later["squares"] + delta * mean_shift * earlier["n"]
    )
    return F.coalesce(
        _moments_struct(n, earlier["mean"] + mean_shift, sum_squares), earlier, later
    )


MOMENTS = Fold(over=_moments_over, merge=_merge_moments)
