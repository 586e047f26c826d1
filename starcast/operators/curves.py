"""Shared helpers for smoothers: input aggregation, evaluation grids and result tables."""

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.numbers import is_finite
from starcast.operators.cells import mean_target, row_count, aggregate_to_cells
from starcast.session import small_table

# Number of evenly spaced evaluation points per curve, and the level of its confidence band.
CURVE_POINTS = 80
CONFIDENCE = 0.95


def points_by_x(df: DataFrame, x: str, y: str) -> DataFrame:
    """Aggregate ``y`` into one cell per distinct ``x``, using only rows where both are finite."""
    x_col = F.col(x).cast("double")
    y_col = F.col(y).cast("double")
    return aggregate_to_cells(
        df.where(is_finite(x_col) & is_finite(y_col)), [x_col.alias("x")], y_col
    )


@dataclass(frozen=True)
class Extent:
    """Summary statistics of a smoother's input: row count, distinct x count, x range and mean y."""

    rows: int
    distinct: int
    low: float | None
    high: float | None
    mean: float | None

    @classmethod
    def of(cls, points_df: DataFrame) -> "Extent":
        """Compute the statistics from the output of :func:`points_by_x`."""
        aggregates = (row_count(), F.count("*"), F.min("x"), F.max("x"), mean_target())
        return cls(*points_df.agg(*aggregates).first())

    def grid(self, num_points: int) -> np.ndarray:
        """Return evenly spaced values over the x range, or an empty array if there is no data."""
        if num_points < 2:
            raise ValueError(f"a curve needs at least two points, not {num_points}")
        return (
            np.linspace(self.low, self.high, num_points) if self.rows else np.empty(0)
        )

    def step(self, num_points: int) -> float:
        """Return the spacing between adjacent grid points."""
        return (self.high - self.low) / (num_points - 1)


def curve_table(
    spark: SparkSession, x: str, grid: np.ndarray, fit: np.ndarray, margin: np.ndarray
) -> DataFrame:
    """Return ``(point_no, x, fit, band_low, band_high)``, replacing non-finite values with null."""
    points = np.column_stack([grid, fit, fit - margin, fit + margin]).tolist()
    rows = [
        (point_no, *(value if math.isfinite(value) else None for value in point))
        for point_no, point in enumerate(points, start=1)
    ]
    schema = (
        f"point_no int, `{x}` double, fit double, band_low double, band_high double"
    )
    return small_table(spark, rows, schema)


def t_quantile(dof: np.ndarray | float) -> np.ndarray:
    """Return the two-sided Student's t critical value for the confidence band.

    Uses closed forms for one and two degrees of freedom. Above that, uses the series expansion from
    Abramowitz and Stegun (26.7.5), which is accurate to about 0.1%. Returns NaN for ``dof < 1``.
    """
    z = NormalDist().inv_cdf((1 + CONFIDENCE) / 2)
    coefficients = [
        z,
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
        (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160,
    ]
    dof = np.asarray(dof, dtype=float)
    return np.select(
        [dof >= 3, dof >= 2, dof >= 1],
        [
            np.polynomial.polynomial.polyval(1 / np.maximum(dof, 3), coefficients),
            CONFIDENCE * math.sqrt(2 / (1 - CONFIDENCE**2)),
            math.tan(math.pi * CONFIDENCE / 2),
        ],
        default=np.nan,
    )
