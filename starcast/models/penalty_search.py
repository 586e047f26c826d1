"""Coordinate search over penalties until no single change lowers the full model's holdout error.

Changing an early penalty changes all later effects, so the closed form used by a sweep does not
apply. However, the squared error is a rational function of each penalty with poles only at -1 and
below, which makes it very smooth in ``log(1 + penalty)``. The whole curve can be interpolated from
a few Chebyshev nodes (Trefethen, "Approximation Theory and Approximation Practice", 2013), and the
nodes of all factors are evaluated together in one pass per factor.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.polynomial import chebyshev
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.models.tuning import Tuning
from starcast.operators.joins import Lookup, join_lookups

# Stop searching when no single penalty change reduces the RMSE by more than this.
MIN_GAIN = 5e-9

# Target relative error when interpolating the error curves.
_INTERPOLATION_ERROR = 1e-11


@dataclass(frozen=True)
class Refinement:
    """The refined penalties, their holdout RMSE, and the RMSE from greedy one-pass tuning."""

    penalties: dict[str, float]
    rmse: float | None
    greedy_rmse: float | None


def refine(cells: DataFrame, tuning: Tuning) -> Refinement:
    """Refine the penalties from ``tuning`` by coordinate search on the same grid."""
    initial_penalties = tuning.model.penalties
    greedy_rmse = tuning.sweeps[-1].best().rmse
    grid = np.array(tuning.sweeps[-1].grid.values())
    if greedy_rmse is None or len(grid) == 1:
        return Refinement(initial_penalties, greedy_rmse, greedy_rmse)

    def evaluate_penalties(penalties: np.ndarray) -> tuple[float, np.ndarray]:
        return _errors_along_axes(
            cells, list(initial_penalties), tuning.model.mu, penalties, grid
        )

    current = np.array(list(initial_penalties.values()))
    error, curves = evaluate_penalties(current)
    while curves.min() < error - MIN_GAIN:
        # Updating all penalties at once usually saves passes. Fall back to the best single update.
        full_update = grid[curves.argmin(axis=1)]
        single_update = np.where(
            np.arange(len(current)) == curves.min(axis=1).argmin(), full_update, current
        )
        for candidate in (full_update, single_update):
            new_error, new_curves = evaluate_penalties(candidate)
            if new_error <= (error + curves.min()) / 2:
                break
        if new_error >= error:
            break
        current = candidate
        error = new_error
        curves = new_curves
    return Refinement(
        dict(zip(initial_penalties, current.tolist())),
        min(error, greedy_rmse),
        greedy_rmse,
    )


def holdout_errors(
    cells: DataFrame, factors: Sequence[str], mu: float, trials: np.ndarray
) -> np.ndarray:
    """Return the full model's exact holdout MSE for each row of penalties in ``trials``."""
    centred_df = cells.withColumn("centred", F.col("mean") - mu)
    train_df = centred_df.where("NOT held")
    residual_exprs, effects = ["centred"] * len(trials), []
    for stage, factor in enumerate(factors):
        residual_sums_sql = ", ".join(f"sum(n * ({expr}))" for expr in residual_exprs)
        totals_df = (
            join_lookups(train_df, *effects)
            .groupBy(factor)
            .agg(
                F.expr("sum(n) AS size"),
                F.expr(f"array({residual_sums_sql}) AS residuals"),
            )
        )
        effect = F.zip_with(
            "residuals",
            F.lit(trials[:, stage]),
            lambda total, lam: total / (F.col("size") + lam),
        )
        effects.append(
            Lookup.of(totals_df.select(factor, effect.alias(f"b{stage}")), [factor])
        )
        residual_exprs = [
            f"{expr} - b{stage}[{i}]" for i, expr in enumerate(residual_exprs)
        ]

    mse_sql = ", ".join(
        f"sum(spread + n * pow({expr}, 2)) / sum(n)" for expr in residual_exprs
    )
    holdout_df = join_lookups(centred_df.where("held"), *effects)
    return np.array(holdout_df.selectExpr(f"array({mse_sql})").first()[0])


def _errors_along_axes(
    cells: DataFrame,
    factors: Sequence[str],
    mu: float,
    penalties: np.ndarray,
    grid: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Return the RMSE at ``penalties`` and each factor's interpolated RMSE curve over ``grid``."""
    log_range = math.log1p(grid[-1])
    # The poles lie at least pi away from the real axis, which sets the rate of convergence.
    num_nodes = math.ceil(
        -math.log(_INTERPOLATION_ERROR) / math.asinh(2 * math.pi / log_range)
    )
    nodes = chebyshev.chebpts1(num_nodes)

    trials = np.tile(penalties, (1 + len(factors) * num_nodes, 1))
    for axis in range(len(factors)):
        trials[1 + axis * num_nodes : 1 + (axis + 1) * num_nodes, axis] = np.expm1(
            (nodes + 1) * log_range / 2
        )
    mse = holdout_errors(cells, factors, mu, trials)

    coeffs = chebyshev.chebfit(
        nodes, mse[1:].reshape(len(factors), num_nodes).T, num_nodes - 1
    )
    curves = chebyshev.chebval(2 * np.log1p(grid) / log_range - 1, coeffs)
    return math.sqrt(mse[0]), np.sqrt(np.maximum(curves, 0))
