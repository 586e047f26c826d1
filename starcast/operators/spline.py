"""A penalised cubic spline whose smoothness is chosen by restricted maximum likelihood (REML).

Between two knots the spline is a cubic, so a dozen power sums per knot interval are sufficient
statistics. Spark computes these in one pass, and each candidate penalty then needs only a linear
solve with one unknown per basis function (Wood, JRSS B 2011).
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from numpy.polynomial import Polynomial
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.cells import squared_error
from starcast.operators.curves import (
    CURVE_POINTS,
    Extent,
    curve_table,
    points_by_x,
    t_quantile,
)
from starcast.operators.quantiles import exact_quantiles
from starcast.sources.scratch import checkpoint

NUM_KNOTS = 10

_SPLINE_ORDER = 4
_MAX_WIDTH_RATIO = 3
_CANDIDATE_PENALTIES = np.logspace(-12, 6, 145)

# A straight line has no curvature, so this many dimensions go unpenalised.
_LINEAR_TERMS = 2

# The fraction of the total sum of squares below which a loss is floating-point noise.
_EPSILON = 1e-12

# The integral over [0, 1] of the squared second derivative, in the coefficients of 1, t, t^2, t^3.
_CURVATURE = np.array([[0, 0, 0, 0], [0, 0, 0, 0], [0, 0, 4, 6], [0, 0, 6, 12]])


def penalised_spline(
    rows: DataFrame, x: str, y: str, knots: int = NUM_KNOTS, points: int = CURVE_POINTS
) -> DataFrame:
    """Fit a spline and return ``(point_no, x, fit, band_low, band_high, degrees_of_freedom)``.

    Knots lie at quantiles of the distinct x, with more added along a long tail. Curvature is
    measured per knot interval, so smoothing is strongest where data are sparse. The 95% confidence
    band uses each interval's residual variance. Two degrees of freedom mean a straight line.
    """
    if knots < 2:
        raise ValueError(f"a spline needs at least two knots, not {knots}")
    points_df = checkpoint(points_by_x(rows, x, y))
    extent = Extent.of(points_df)
    grid = extent.grid(points)
    fit = margin = np.full(len(grid), np.nan)
    effective_dof = None
    if extent.distinct > 1:
        probabilities = [Fraction(step, knots - 1) for step in range(knots)]
        quantiles = [
            quantile.floor
            for quantile in exact_quantiles(points_df, "x", probabilities)
        ]
        basis = _Basis.on(_refine_knots(np.unique(quantiles)))
        model = _LeastSquares.of(points_df, basis, extent).most_likely_fit()
        design = basis.at(grid)
        effective_dof = model.freedom()
        fit = extent.mean + design @ model.weights
        variance = np.einsum("pj,jk,pk->p", design, model.covariance(), design)
        margin = t_quantile(extent.rows - effective_dof) * np.sqrt(
            np.maximum(variance, 0)
        )
    curve_df = curve_table(rows.sparkSession, x, grid, fit, margin)
    return curve_df.withColumn(
        "degrees_of_freedom", F.lit(effective_dof).cast("double")
    )


def _refine_knots(knots: np.ndarray) -> np.ndarray:
    """Bisect knot intervals until none is much wider than a neighbour.

    With heavy-tailed x, the last quantile interval spans nearly the whole range, which is too wide
    for one cubic. The number of added knots is logarithmic in the length of the tail.
    """
    while True:
        widths = np.diff(knots)
        padded_widths = np.pad(widths, 1, constant_values=np.inf)
        too_wide = widths > _MAX_WIDTH_RATIO * np.minimum(
            padded_widths[:-2], padded_widths[2:]
        )
        refined_knots = np.union1d(knots, (knots[:-1] + widths / 2)[too_wide])
        if len(refined_knots) == len(knots):
            return knots
        knots = refined_knots


@dataclass(frozen=True)
class _Basis:
    """Cubic B-splines. ``pieces[i, p, j]`` is spline j's coefficient of ``t**p`` in interval i."""

    knots: np.ndarray
    pieces: np.ndarray

    @classmethod
    def on(cls, knots: np.ndarray) -> "_Basis":
        padded_knots = np.pad(knots, _SPLINE_ORDER - 1, mode="edge")
        pieces = np.zeros(
            (len(knots) - 1, _SPLINE_ORDER, len(knots) + _SPLINE_ORDER - 2)
        )
        for interval, (start, width) in enumerate(zip(knots, np.diff(knots))):
            splines = [Polynomial([1.0])]
            # Cox-de Boor recurrence: each spline contributes to two splines of the next degree.
            for degree in range(1, _SPLINE_ORDER):
                next_splines = [Polynomial([0.0])] * (degree + 1)
                for idx, spline in enumerate(splines):
                    knot_idx = interval + _SPLINE_ORDER - degree + idx
                    low = padded_knots[knot_idx]
                    high = padded_knots[knot_idx + degree]
                    alpha = Polynomial([start - low, width]) / (high - low)
                    next_splines[idx] = next_splines[idx] + (1 - alpha) * spline
                    next_splines[idx + 1] = next_splines[idx + 1] + alpha * spline
                splines = next_splines
            for idx, spline in enumerate(splines):
                pieces[interval, : len(spline.coef), interval + idx] = spline.coef
        return cls(knots, pieces)

    def at(self, xs: np.ndarray) -> np.ndarray:
        interval = np.searchsorted(self.knots[1:-1], xs)
        t = (xs - self.knots[interval]) / np.diff(self.knots)[interval]
        return np.einsum(
            "xp,xpj->xj",
            np.vander(t, _SPLINE_ORDER, increasing=True),
            self.pieces[interval],
        )

    def roughness(self) -> np.ndarray:
        return np.einsum("ipj,pq,iqk->jk", self.pieces, _CURVATURE, self.pieces)


@dataclass(frozen=True)
class _LeastSquares:
    """The normal equations for the centred y, stored per knot interval."""

    grams: np.ndarray
    moments: np.ndarray
    squares: np.ndarray
    rows: np.ndarray
    roughness: np.ndarray

    @classmethod
    def of(cls, points_df: DataFrame, basis: _Basis, extent: Extent) -> "_LeastSquares":
        x, interval = F.col("x"), F.col("interval_no")
        interior_knots = basis.knots[1:-1].tolist()
        binned_df = points_df.withColumn(
            "interval_no",
            sum(((x > knot).cast("int") for knot in interior_knots), F.lit(0)),
        )
        t = (x - F.lit(basis.knots)[interval]) / F.lit(np.diff(basis.knots))[interval]
        powers = [F.col("n") * t**power for power in range(2 * _SPLINE_ORDER - 1)]
        sums_df = binned_df.groupBy(interval).agg(
            F.array(*map(F.sum, powers)),
            F.array(
                *(
                    F.sum(power * (F.col("mean") - extent.mean))
                    for power in powers[:_SPLINE_ORDER]
                )
            ),
            F.sum(squared_error(F.lit(extent.mean))),
        )
        nonempty_intervals, t_sums, y_sums, sums_of_squares = map(
            np.array, zip(*sums_df.collect())
        )
        pieces = basis.pieces[nonempty_intervals]
        monomial_grams = t_sums[
            :, np.add.outer(range(_SPLINE_ORDER), range(_SPLINE_ORDER))
        ]
        grams = pieces.transpose(0, 2, 1) @ monomial_grams @ pieces
        moments = np.einsum("ipj,ip->ij", pieces, y_sums)
        return cls(grams, moments, sums_of_squares, t_sums[:, 0], basis.roughness())

    def most_likely_fit(self) -> "_Fit":
        """Return the fit with the best REML score, preferring the largest penalty on a tie.

        Cross-validation would also work, but is more prone to overfitting.
        """
        gram = self.grams.sum(axis=0)
        fits = []
        for penalty in (
            np.trace(gram) / np.trace(self.roughness) * _CANDIDATE_PENALTIES[::-1]
        ):
            system = gram + penalty * self.roughness
            inverse = np.linalg.pinv(system, hermitian=True)
            fits.append(
                _Fit(self, penalty, system, inverse, inverse @ self.moments.sum(axis=0))
            )
        return min(fits, key=_Fit.deviance)


@dataclass(frozen=True)
class _Fit:
    """The fitted spline coefficients (``weights``) for one penalty value."""

    problem: _LeastSquares
    penalty: float
    system: np.ndarray
    inverse: np.ndarray
    weights: np.ndarray

    def deviance(self) -> float:
        total_ss = self.problem.squares.sum()
        loss = max(total_ss - np.sum(self.problem.moments @ self.weights), 0)
        return (
            (self.problem.rows.sum() - _LINEAR_TERMS)
            * np.log(loss + _EPSILON * (total_ss or 1))
            + np.linalg.slogdet(self.system).logabsdet
            - (len(self.weights) - _LINEAR_TERMS) * np.log(self.penalty)
        )

    def freedom(self) -> float:
        return float(self._leverages().sum())

    def covariance(self) -> np.ndarray:
        """Return the coefficient covariance. Sparse intervals shrink towards the pooled variance."""
        problem, weights = self.problem, self.weights
        explained_ss = (2 * problem.moments - problem.grams @ weights) @ weights
        residual_ss = np.maximum(problem.squares - explained_ss, 0)
        residual_dof = problem.rows - self._leverages()
        pooled_variance = residual_ss.sum() / max(residual_dof.sum(), 1)
        interval_variances = (residual_ss + pooled_variance) / (residual_dof + 1)
        score_covariance = (
            np.tensordot(interval_variances, problem.grams, 1)
            + pooled_variance * self.penalty * problem.roughness
        )
        return self.inverse @ score_covariance @ self.inverse

    def _leverages(self) -> np.ndarray:
        return np.einsum("jk,ijk->i", self.inverse, self.problem.grams)
