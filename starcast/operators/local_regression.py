"""Local quadratic regression (LOESS; Cleveland, JASA 1979), exact over any number of points.

The curve is evaluated on an evenly spaced grid. At each grid point a quadratic is fitted to the
nearest neighbours, with tricube weights. Rows are first aggregated by distinct x; after that only
a few sums per grid point are collected to the driver.
"""

import math
from fractions import Fraction
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.operators.curves import (
    CURVE_POINTS,
    Extent,
    curve_table,
    points_by_x,
    t_quantile,
)
from starcast.operators.ordering import running_total
from starcast.session import get_shuffle_partitions
from starcast.sources.scratch import checkpoint

# The fraction of the points used in each local fit.
SPAN = 0.75

_NUM_TERMS = 3
_NEGLIGIBLE_WEIGHT = 1e-12
_RANKS_PER_WINDOW = 2**20


def local_regression(
    rows: DataFrame, x: str, y: str, span: float = SPAN, points: int = CURVE_POINTS
) -> DataFrame:
    """Fit a LOESS curve and return ``(point_no, x, fit, band_low, band_high)``.

    The fit is null where fewer than three distinct x values have nonzero weight. The 95% confidence
    band comes from the local residual variance, and is null if no local fit can estimate it.
    """
    if not 0 < span <= 1:
        raise ValueError(f"the span must be above 0 and at most 1, not {span}")
    ranked_df = running_total(points_by_x(rows, x, y), ["x"], "n", "last_rank")
    extent = Extent.of(ranked_df)
    grid = extent.grid(points)
    num_neighbours = math.floor(Fraction(str(span)) * extent.rows)
    fit = margin = np.full(len(grid), np.nan)
    if min(extent.distinct, num_neighbours) >= _NUM_TERMS:
        lower_bounds, upper_bounds = _find_neighbourhoods(
            ranked_df, extent, grid, num_neighbours
        )
        with np.errstate(divide="ignore", invalid="ignore"):
            fit, margin = _fit_quadratics(
                _with_kernel_weights(ranked_df, lower_bounds, upper_bounds), grid
            )
    return curve_table(rows.sparkSession, x, grid, fit, margin)


def _find_neighbourhoods(
    ranked_df: DataFrame, extent: Extent, grid: np.ndarray, num_neighbours: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the open interval around each grid point that extends to its furthest neighbour.

    The nearest neighbours form a sliding window in sorted order, and the best window is one of the
    two whose midpoints bracket the grid point. So only the first and last window between adjacent
    grid points are needed.
    """
    grid_cell = F.floor(
        (F.expr("(first_x + last_x) / 2") - extent.low) / extent.step(len(grid))
    )
    window_bounds = F.struct("first_x", "last_x")
    candidates_df = (
        _sliding_window_bounds(ranked_df, extent.rows, num_neighbours)
        .groupBy(grid_cell)
        .agg(F.min(window_bounds), F.max(window_bounds))
    )
    windows = [
        tuple(map(Fraction, bounds))
        for _, *pair in candidates_df.collect()
        for bounds in pair
    ]
    intervals = []
    for centre in map(Fraction, grid):
        bandwidth = min(max(centre - first, last - centre) for first, last in windows)
        intervals.append((centre - bandwidth, centre + bandwidth))
    lower_bounds, upper_bounds = np.array(intervals, dtype=float).T
    return lower_bounds, upper_bounds


def _sliding_window_bounds(
    ranked_df: DataFrame, total_rows: int, length: int
) -> DataFrame:
    """Return ``(first_x, last_x)`` for the window of ``length`` sorted points starting at each x.

    The value at a rank is found with an as-of join, partitioned into fixed-size rank ranges.
    """
    starts_df = ranked_df.selectExpr("x", "last_rank - n + 1 AS rank", "last_rank")
    width = _RANKS_PER_WINDOW
    values_df = starts_df.selectExpr(
        "rank",
        "x",
        f"explode(sequence(rank DIV {width}, last_rank DIV {width})) AS window_no",
    )
    ends_df = (
        starts_df.selectExpr(f"rank + {length - 1} AS rank", "x AS first_x")
        .where(F.col("rank") <= total_rows)
        .withColumn("window_no", F.expr(f"rank DIV {width}"))
    )
    x_at_rank = F.max("x").over(Window.partitionBy("window_no").orderBy("rank"))
    union_df = values_df.unionByName(ends_df, allowMissingColumns=True)
    return union_df.select("first_x", x_at_rank.alias("last_x")).where(
        "first_x IS NOT NULL"
    )


def _with_kernel_weights(
    points: DataFrame, lower_bounds: np.ndarray, upper_bounds: np.ndarray
) -> DataFrame:
    """Pair each grid point with the distinct x in its neighbourhood, with tricube weight ``w``."""
    x = F.col("x")
    low = _value_at_grid_point(lower_bounds)
    high = _value_at_grid_point(upper_bounds)
    # Repartition first: Spark sizes tasks by their input and cannot anticipate the explode.
    repartitioned_df = checkpoint(
        points.repartition(get_shuffle_partitions(points.sparkSession), "x")
    )
    exploded_df = repartitioned_df.withColumn(
        "point", F.explode(F.lit(np.arange(len(lower_bounds), dtype=np.int32)))
    )
    # Compute the tricube from the distance to the nearest bound, which stays exact near the bounds.
    edge_distance = 2 * F.least(x - low, high - x) / (high - low)
    return (
        exploded_df.where((x > low) & (x < high))
        .withColumn("depth", edge_distance)
        .withColumn("root", F.expr("depth * (3 - depth * (3 - depth))"))
        .selectExpr("point", "x", "n", "mean", "spread", "root * root * root AS w")
    )


def _fit_quadratics(
    weighted_df: DataFrame, grid: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fitted value and confidence band half-width at each grid point.

    Normal equations in powers of x lose all precision on heavy-tailed counts. Instead each of
    three passes adds one orthogonal polynomial (Forsythe, SIAM 1957) and fits the residuals.
    """

    def sum_by_grid_point(*terms: Column) -> np.ndarray:
        totals = np.full((len(grid), len(terms)), np.nan)
        for point, *values in (
            weighted_df.groupBy("point").agg(*map(F.sum, terms)).collect()
        ):
            totals[point] = values
        return totals.T

    x, y, n, w = map(F.col, ("x", "mean", "n", "w"))
    weight = n * w

    distinct_counts, row_counts, norm0, x_sum, y_sum = sum_by_grid_point(
        F.lit(1), n, weight, weight * x, weight * y
    )
    x_mean, y_mean = x_sum / norm0, y_sum / norm0
    linear = x - _value_at_grid_point(x_mean)
    residual = y - _value_at_grid_point(y_mean)

    weighted_square = weight * linear * linear
    norm1, cube_sum, linear_moment = sum_by_grid_point(
        weighted_square, weighted_square * linear, weight * linear * residual
    )
    skew = cube_sum / norm1
    variance = norm1 / norm0
    slope = linear_moment / norm1
    quadratic = (linear - _value_at_grid_point(skew)) * linear - _value_at_grid_point(
        variance
    )
    residual = residual - _value_at_grid_point(slope) * linear

    basis = (F.lit(1.0), linear, quadratic)
    pairs = list(combinations_with_replacement(range(_NUM_TERMS), 2))
    norm2, quadratic_moment, linear_rss, *gram_entries = sum_by_grid_point(
        weight * quadratic * quadratic,
        weight * quadratic * residual,
        w * F.col("spread") + weight * residual * residual,
        *(weight * w * basis[j] * basis[k] for j, k in pairs),
    )
    quadratic_coef = quadratic_moment / norm2

    offset = grid - x_mean
    design = np.array([np.ones_like(grid), offset, (offset - skew) * offset - variance])
    fit = np.where(
        distinct_counts >= _NUM_TERMS,
        y_mean + slope * design[1] + quadratic_coef * design[2],
        np.nan,
    )

    norms = np.array([norm0, norm1, norm2])
    gram = np.empty((_NUM_TERMS, _NUM_TERMS, len(grid)))
    for (j, k), entry in zip(pairs, gram_entries):
        gram[j, k] = gram[k, j] = entry
    residual_dof = norm0 - np.einsum("jjp,jp->p", gram, 1 / norms)
    residual_variance = (
        np.maximum(linear_rss - quadratic_coef * quadratic_moment, 0) / residual_dof
    )
    # If three points carry nearly all the weight, variance is not estimable: use the largest found.
    is_estimable = residual_dof > _NEGLIGIBLE_WEIGHT * norm0
    residual_variance = np.where(
        is_estimable,
        residual_variance,
        np.fmax.reduce(residual_variance[is_estimable], initial=np.nan),
    )
    variance_factor = np.einsum("jp,jkp,kp->p", design / norms, gram, design / norms)
    return fit, t_quantile(np.maximum(row_counts - _NUM_TERMS, 1)) * np.sqrt(
        residual_variance * variance_factor
    )


def _value_at_grid_point(values: np.ndarray) -> Column:
    return F.lit(values)[F.col("point")]
