"""Minimum covariance determinant (MCD) estimation per group, using Spark aggregations.

A concentration step (C-step) refits the estimate on the points closest to the current one, which
never increases the determinant. Each step is a single aggregation over all points: moments are
aggregated into narrow distance bands, and the closest bands are combined. This avoids sorting a
group or collecting it into a single task, regardless of its size.

Points have a ``stratum`` and a feature vector ``x``. Matrices are stored as row-major arrays.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement, count, product, takewhile

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.storage import store
from ledgerflow.operators.lookup import lookup_join

_BANDS_PER_DOUBLING = 16
_CONVERGENCE_TOLERANCE = 0.01


def _chi_square_cdf(dof: int, value: float) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, x = dof / 2, value / 2
    terms = (
        (n, math.exp((shape + n) * math.log(x) - x - math.lgamma(shape + n + 1)))
        for n in count()
    )
    return sum(
        term
        for _, term in takewhile(lambda pair: pair[0] < x or pair[1] > 1e-16, terms)
    )


def chi_square_quantile(dof: int, probability: float) -> float:
    """Compute the chi-square quantile for ``dof`` degrees of freedom by bisection.

    This is the squared Mahalanobis distance that covers ``probability`` of a normal distribution.
    """
    low, high = 0.0, 100.0 + 10 * dof
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if _chi_square_cdf(dof, mid) < probability else (low, mid)
        )
    return high


def squared_mahalanobis_distance(n_dims: int) -> Column:
    """Return the squared Mahalanobis distance of ``x`` from ``center``, given ``precision``."""
    terms = (
        f"{1 if i == j else 2} * precision[{i * n_dims + j}]"
        f" * (x[{i}] - center[{i}]) * (x[{j}] - center[{j}])"
        for i, j in combinations_with_replacement(range(n_dims), 2)
    )
    return F.expr(" + ".join(terms))


def _invert_scatter_matrices(scatter_df: DataFrame, n_dims: int) -> DataFrame:
    """Replace ``scatter`` with its inverse, ``precision``, and ``log_det`` using Gauss-Jordan."""
    pivot, pivot_row_value, pivot_col_value = (
        f"done.matrix[{index}]"
        for index in (
            f"k * {n_dims + 1}",
            f"k * {n_dims} + at % {n_dims}",
            f"at - at % {n_dims} + k",
        )
    )
    elimination_sql = f"""
        aggregate(sequence(0, {n_dims - 1}), struct(scatter AS matrix, 0D AS log_det), (done, k) ->
            struct(
                transform(done.matrix, (value, at) -> CASE
                    WHEN at = k * {n_dims + 1} THEN 1 / value
                    WHEN at DIV {n_dims} = k THEN value / {pivot}
                    WHEN at % {n_dims} = k THEN -value / {pivot}
                    ELSE value - {pivot_row_value} * {pivot_col_value} / {pivot} END) AS matrix,
                done.log_det + ln({pivot}) AS log_det))
    """
    return scatter_df.withColumn("inverse", F.expr(elimination_sql)).selectExpr(
        "stratum", "start", "center", "inverse.matrix AS precision", "inverse.log_det"
    )


def _starts(points: DataFrame, stddev_floors: Sequence[float]) -> DataFrame:
    """Build two initial estimates per stratum: one from means and variances, one from medians."""
    axes = range(len(stddev_floors))

    def build_estimate_sql(
        start_id: int, center_template: str, variance_template: str
    ) -> str:
        cells = (
            (
                f"{variance_template.format(i)} + {stddev_floors[i] ** 2}D"
                if i == j
                else "0D"
            )
            for i, j in product(axes, axes)
        )
        return (
            f"named_struct('start', {start_id},"
            f" 'center', array({', '.join(map(center_template.format, axes))}),"
            f" 'scatter', array({', '.join(cells)}))"
        )

    mean_sql = build_estimate_sql(0, "avg(x[{}])", "var_pop(x[{}])")
    median_sql = build_estimate_sql(
        1, "percentile_approx(round(x[{}], 3), 0.5, 1000)", "0D"
    )
    initial_df = points.groupBy("stratum").agg(
        F.expr(f"array({mean_sql}, {median_sql}) AS guesses")
    )
    return _invert_scatter_matrices(
        initial_df.selectExpr("stratum", "inline(guesses)"), len(stddev_floors)
    )


def _run_concentration_step(
    points: DataFrame,
    estimates: DataFrame,
    stddev_floors: Sequence[float],
    support: float,
) -> DataFrame:
    n_dims = len(stddev_floors)
    moments = {f"m{i}": f"x[{i}]" for i in range(n_dims)} | {
        f"m{i}_{j}": f"x[{i}] * x[{j}]"
        for i, j in combinations_with_replacement(range(n_dims), 2)
    }
    band = F.floor(
        _BANDS_PER_DOUBLING
        * F.log2(F.greatest(squared_mahalanobis_distance(n_dims), F.lit(1e-6)))
    )
    band_moments = (
        lookup_join(points, estimates, ["stratum"], "inner")
        .groupBy("stratum", "start", band.alias("band"))
        .agg(
            F.count("*").alias("n"),
            *(F.expr(f"avg({expr}) AS {name}") for name, expr in moments.items()),
        )
    )
    estimate_window = Window.partitionBy("stratum", "start")
    n_closer = F.sum("n").over(estimate_window.orderBy("band")) - F.col("n")
    n_selected = F.least(
        F.col("n"), F.ceil(support * F.sum("n").over(estimate_window)) - n_closer
    )
    means = (
        band_moments.withColumn("taken", n_selected)
        .where("taken > 0")
        .groupBy("stratum", "start")
        .agg(
            *(F.expr(f"sum(taken * {name}) / sum(taken) AS {name}") for name in moments)
        )
    )
    # Correct for the variance lost by keeping only the closest points of a normal distribution.
    consistency_factor = support / _chi_square_cdf(
        n_dims + 2, chi_square_quantile(n_dims, support)
    )
    cells = (
        f"{consistency_factor}D * (m{min(i, j)}_{max(i, j)} - m{i} * m{j}) + {stddev_floors[i] ** 2 * (i == j)}D"
        for i, j in product(range(n_dims), repeat=2)
    )
    center = F.array(*(f"m{i}" for i in range(n_dims)))
    scatter = F.array(*map(F.expr, cells))
    return _invert_scatter_matrices(
        means.withColumns({"center": center, "scatter": scatter}), n_dims
    )


def estimate_robust_covariance(
    points: DataFrame,
    stddev_floors: Sequence[float],
    support: float,
    max_steps: int = 12,
) -> DataFrame:
    """Estimate the MCD ``center`` and ``precision`` matrix for each ``stratum``.

    ``support`` is the fraction of points to fit on. The squared ``stddev_floors`` are added to the
    variances so that a near-constant feature cannot produce infinite distances. Iteration stops
    once no determinant decreases by more than about 1%.
    """
    estimates = store(
        _run_concentration_step(
            points, store(_starts(points, stddev_floors)), stddev_floors, support
        )
    )
    for _ in range(max_steps - 1):
        previous = estimates.selectExpr("stratum", "start", "log_det AS log_det_before")
        estimates = store(
            _run_concentration_step(points, estimates, stddev_floors, support)
        )
        comparison_df = estimates.join(previous, ["stratum", "start"])
        if comparison_df.where(
            f"log_det_before - log_det > {_CONVERGENCE_TOLERANCE}"
        ).isEmpty():
            break
    best_estimate = F.expr(
        "min_by(struct(center, precision), struct(log_det, start)) AS best"
    )
    return estimates.groupBy("stratum").agg(best_estimate).select("stratum", "best.*")
