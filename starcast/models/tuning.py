"""Grid search for each factor's penalty by holdout RMSE, without refitting for every candidate.

At penalty ``lam``, the unregularised effect ``b`` of a level with ``n`` training rows shrinks by the
fraction ``s = lam / (n + lam)``. Its holdout squared error is quadratic in ``s``, and levels with
equal ``n`` have the same ``s``, so their coefficients can be summed. There are at most
``sqrt(2 * rows)`` distinct values of ``n``. Regardless of grid size, a full curve therefore needs
only one aggregation of the cells plus a small table exploded over the grid.
"""

import math
from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.models.additive import AdditiveModel, fit_mean
from starcast.models.levels import LEVEL_KEYS, LevelTable, explode_levels
from starcast.operators.cells import row_count
from starcast.session import small_table

NUM_FOLDS = 5

# Floating-point tolerances for treating two errors as equal and an error as zero, respectively.
_TIE_TOLERANCE = 2e-15
_ERROR_EPSILON = 1e-13


@dataclass(frozen=True)
class PenaltyGrid:
    """Evenly spaced candidate penalties from 0 to ``largest``."""

    largest: float = 400.0
    step: float = 0.25

    def __post_init__(self) -> None:
        if not (self.step > 0 and self.largest >= 0):
            raise ValueError(
                "a penalty grid needs a positive step and no negative penalty"
            )

    def values(self) -> list[float]:
        """Return all candidate penalties in ascending order."""
        num_steps = math.floor(self.largest / self.step + 1e-9)
        return [i * float(self.step) for i in range(num_steps + 1)]


class PenaltyChoice(NamedTuple):
    """A penalty and its holdout RMSE."""

    penalty: float
    rmse: float | None


@dataclass(frozen=True)
class PenaltySweep:
    """One factor's holdout RMSE at every penalty in a grid, for each group with holdout data."""

    factor: str
    grid: PenaltyGrid
    errors: Mapping[tuple, Sequence[float]]

    def curve(self, *group: Hashable) -> list[PenaltyChoice]:
        """Return each penalty with its RMSE, which is ``None`` if the group has no holdout scores."""
        penalties = self.grid.values()
        return list(
            map(
                PenaltyChoice,
                penalties,
                self.errors.get(group, [None] * len(penalties)),
            )
        )

    def best(self, *group: Hashable) -> PenaltyChoice:
        """Return the smallest penalty that minimises RMSE, or 0 if the group has no holdout scores."""
        if group not in self.errors:
            return PenaltyChoice(0.0, None)
        threshold = max(min(self.errors[group]) + _TIE_TOLERANCE, _ERROR_EPSILON)
        return next(choice for choice in self.curve(*group) if choice.rmse <= threshold)


@dataclass(frozen=True)
class Tuning:
    """Each stage's penalty sweep and the model fitted on the training set with the best penalties."""

    model: AdditiveModel
    sweeps: Sequence[PenaltySweep]

    def curves(self, spark: SparkSession) -> DataFrame:
        """Return ``(stage, lam, factor, rmse)`` for every stage and penalty."""
        rows = [
            (stage, penalty, sweep.factor, rmse)
            for stage, sweep in enumerate(self.sweeps, start=1)
            for penalty, rmse in sweep.curve()
        ]
        return small_table(
            spark, rows, "stage int, lam double, factor string, rmse double"
        )

    def choices(self, spark: SparkSession) -> DataFrame:
        """Return ``(stage, factor, lam, rmse)`` for the best penalty at each stage."""
        rows = [
            (stage, sweep.factor, *sweep.best())
            for stage, sweep in enumerate(self.sweeps, start=1)
        ]
        return small_table(
            spark, rows, "stage int, factor string, lam double, rmse double"
        )

    @classmethod
    def restore(
        cls, model: AdditiveModel, curves_df: DataFrame, grid: PenaltyGrid
    ) -> "Tuning":
        """Rebuild a tuning result from its saved model and :meth:`curves` output."""
        errors = _errors_by_group(curves_df, ["factor"])
        sweeps = [
            PenaltySweep(
                factor, grid, {(): errors[(factor,)]} if (factor,) in errors else {}
            )
            for factor in model.penalties
        ]
        return cls(model, sweeps)


def tune(
    cells: DataFrame,
    factors: Sequence[str],
    grid: PenaltyGrid = PenaltyGrid(),
    by: Sequence[str] = (),
    pooled: bool = False,
) -> Tuning:
    """Tune penalties greedily, one factor at a time, without revisiting earlier choices.

    Effects are fitted on the training cells and penalties are evaluated on those flagged ``held``.
    Levels unseen in training have zero effect. Each ``by`` group gets its own model, and its own
    penalties unless errors are ``pooled`` across groups, as for cross-validation folds.

    The reported errors are optimistic because the same holdout is used for tuning and evaluation.
    """
    model = fit_mean(cells.where("NOT held"), by)
    penalty_keys = () if pooled else by
    sweeps = []
    for factor in factors:
        totals = level_totals(model, cells, [factor])
        curves_df = _error_curves(totals.rows, grid, penalty_keys)
        sweeps.append(
            PenaltySweep(factor, grid, _errors_by_group(curves_df, penalty_keys))
        )
        model = model.with_term(
            factor, totals, _chosen_penalty(sweeps[-1], penalty_keys)
        )
    return Tuning(model, sweeps)


def tune_across_folds(
    cells: DataFrame,
    factors: Sequence[str],
    num_folds: int,
    grid: PenaltyGrid = PenaltyGrid(),
) -> Tuning:
    """Tune by cross-validation over ``own_fold``, training each fold's model on the other folds."""
    fold_cells = cells.selectExpr(
        "*", f"explode(sequence(0L, {num_folds - 1})) AS fold"
    )
    split_cells = fold_cells.withColumn("held", F.expr("fold = own_fold"))
    return tune(split_cells, factors, grid, by=["fold"], pooled=True)


def level_totals(
    model: AdditiveModel, cells: DataFrame, factors: Sequence[str]
) -> LevelTable:
    """Aggregate the residuals of ``model`` by factor level for the training and holdout sets.

    The training columns are the row count ``n`` and the sum of residuals ``residual``. The holdout
    columns are ``held_n``, ``held_residual`` and the sum of squared residuals ``held_error``.
    """
    residuals_df = model.predict(cells, unknown=0.0).withColumn(
        "miss", F.expr("mean - pred")
    )
    levels_df = residuals_df.select("*", explode_levels(factors))
    totals = levels_df.groupBy(*model.by, *LEVEL_KEYS).agg(
        row_count("NOT held").alias("n"),
        F.expr("sum(n * miss) FILTER (WHERE NOT held) AS residual"),
        row_count("held").alias("held_n"),
        F.expr("sum(n * miss) FILTER (WHERE held) AS held_residual"),
        F.expr("sum(spread + n * miss * miss) FILTER (WHERE held) AS held_error"),
    )
    return LevelTable.of(totals, factors, model.by)


def _error_curves(totals: DataFrame, grid: PenaltyGrid, by: Sequence[str]) -> DataFrame:
    """Return ``(*by, lam, rmse)`` for the groups with holdout data."""
    levels_df = totals.where("held_n > 0").selectExpr(
        "*",
        "coalesce(try_divide(residual, n), 0) AS b",
        "held_error - b * (2 * held_residual - held_n * b) AS unshrunk_error",
    )
    coefficients_df = levels_df.groupBy(*by, "n").agg(
        F.expr("sum(held_n) AS judged"),
        # If the unregularised effect fits perfectly, the subtraction above leaves only rounding error.
        F.expr(
            "sum(if(unshrunk_error < 1e-14 * held_error, 0, unshrunk_error)) AS constant"
        ),
        F.expr("sum(2 * b * (held_residual - held_n * b)) AS linear"),
        F.expr("sum(held_n * b * b) AS quadratic"),
    )
    grid_df = coefficients_df.selectExpr(
        "*", f"explode(sequence(0, {len(grid.values()) - 1})) AS step_no"
    ).selectExpr(
        "*",
        f"step_no * {float(grid.step)}D AS lam",
        "lam / (greatest(n, 1) + lam) AS s",
    )
    sse_expr = "sum(constant + s * (linear + s * quadratic))"
    return grid_df.groupBy(*by, "lam").agg(
        F.expr(f"sqrt(abs({sse_expr}) / sum(judged)) AS rmse")
    )


def _errors_by_group(
    curves_df: DataFrame, by: Sequence[str]
) -> dict[tuple, list[float]]:
    """Collect each group's RMSE curve, dropping curves that contain null or NaN.

    The driver receives one row per group and grid value, regardless of data size.
    """
    errors = defaultdict(list)
    rows = curves_df.select(*by, "lam", "rmse").collect()
    for *group, _, rmse in sorted(rows, key=lambda row: row["lam"]):
        errors[tuple(group)].append(rmse)
    return {
        group: curve
        for group, curve in errors.items()
        if all(rmse is not None and not math.isnan(rmse) for rmse in curve)
    }


def _chosen_penalty(sweep: PenaltySweep, by: Sequence[str]) -> float | Column:
    if not by:
        return sweep.best().penalty
    group_penalties = [
        F.when(
            reduce(
                and_, (F.col(name).eqNullSafe(value) for name, value in zip(by, group))
            ),
            sweep.best(*group).penalty,
        )
        for group in sweep.errors
    ]
    return F.coalesce(*group_penalties, F.lit(0.0))
