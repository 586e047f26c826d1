"""Joint fit of all effects by penalized least squares, independent of factor order.

This is ridge regression on the levels, solved by conjugate gradients (Hestenes and Stiefel, 1952).
The coefficients stay in a distributed table, one row per level, and each iteration scans the cells
once. Frequent levels are highly collinear (e.g. a genre and its category), which would severely
slow convergence, so the preconditioner solves for a fixed number of them exactly in each iteration.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import combinations_with_replacement, count
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.models.additive import AdditiveModel, Term, fit_mean
from starcast.models.levels import LEVEL_KEYS, LevelTable, explode_levels
from starcast.operators.cells import squared_error
from starcast.operators.joins import Lookup, join_lookups
from starcast.session import small_table
from starcast.sources.scratch import spool

# The fit has converged once its loss is provably within this relative tolerance of the minimum.
TOLERANCE = 1e-4
COMMON_LEVELS = 512

_LOSS_EPSILON = 1e-18

log = logging.getLogger(__name__)


class FitStalledError(ArithmeticError):
    """Raised when the loss stops decreasing before the fit has converged."""


class IterationProgress(NamedTuple):
    """The loss after an iteration and an upper bound on its optimality gap."""

    iteration: int
    loss: float
    gap: float
    settled: bool


@dataclass(frozen=True)
class JointFit:
    """The fitted model and its convergence history. Iteration 0 is the initial state."""

    model: AdditiveModel
    history: Sequence[IterationProgress]


def fit_jointly(
    cells: DataFrame,
    penalties: Mapping[str, float],
    start: AdditiveModel | None = None,
    tolerance: float = TOLERANCE,
    common_levels: int = COMMON_LEVELS,
) -> JointFit:
    """Minimize the squared error plus a per-factor L2 penalty on the effects.

    ``start`` provides the fixed mean and the initial effects; the final loss never exceeds its
    loss. ``cells`` is scanned in every iteration, so it should be a stored table. Iterates until
    convergence, and raises :class:`FitStalledError` if rounding error prevents it.
    """
    if not min(penalties.values()) > 0:
        raise ValueError(
            "a joint fit needs positive penalties, or its effects are not unique"
        )
    factors = list(penalties)
    start = start or fit_mean(cells)
    levels = _initialize_levels(cells, penalties, start)
    loss = levels.totals["loss"] or 0.0
    preconditioner = _CommonLevels.of(levels.rows, cells, factors, common_levels)
    state_df = preconditioner.mark(levels.rows.drop("loss")).withColumn(
        "direction", F.lit(0.0)
    )

    history, prev_rho = [], np.inf
    for iteration in count():
        common_step, rho, gap = preconditioner.precondition(state_df)
        converged = gap <= max(tolerance * (loss - gap), _LOSS_EPSILON)
        history.append(IterationProgress(iteration, loss, gap, converged))
        log.info("joint fit: %s", history[-1])
        if converged:
            break
        step = F.coalesce(F.lit(common_step)[F.col("slot")], F.expr("pull / (n + lam)"))
        state_df = state_df.withColumn(
            "direction", step + rho / prev_rho * F.col("direction")
        )
        levels = _with_hessian_product(replace(levels, rows=state_df), cells, factors)
        step_size = rho / levels.totals["curvature"]
        updates = {
            "effect": F.col("effect") + step_size * F.col("direction"),
            "pull": F.col("pull") - step_size * F.col("response"),
        }
        state_df = levels.rows.withColumns(updates).drop("response")
        loss, prev_rho = loss - step_size * rho, rho
        if not loss < history[-1].loss:
            raise FitStalledError(
                f"the loss stopped falling before the fit settled: {history[-1]}"
            )

    fitted_levels = replace(levels, rows=state_df)
    terms = [
        Term(factor, penalty, fitted_levels.lookup(factor, "n", "effect"))
        for factor, penalty in penalties.items()
    ]
    return JointFit(AdditiveModel(start.mu, tuple(terms)), history)


def _initialize_levels(
    cells: DataFrame, penalties: Mapping[str, float], start: AdditiveModel
) -> LevelTable:
    """Compute each level's initial ``n``, ``lam``, ``effect``, ``pull`` and ``loss`` contribution.

    ``pull`` is the conjugate gradient residual: half the negative gradient of the loss.
    """
    exploded_df = start.predict(cells, unknown=0.0).select(
        "n",
        F.lit(0.0).alias("effect"),
        F.expr("n * (mean - pred) AS residual"),
        (squared_error(F.col("pred")) / len(penalties)).alias("error"),
        explode_levels(penalties),
    )
    if start.terms:
        effects_df = start.effects().select(*LEVEL_KEYS, "effect")
        exploded_df = exploded_df.unionByName(effects_df, allowMissingColumns=True)
    sums = [F.sum(name).alias(name) for name in ("n", "effect", "residual", "error")]
    penalty = F.coalesce(
        *(
            F.when(F.col("factor") == factor, float(lam))
            for factor, lam in penalties.items()
        )
    )
    sums_df = (
        exploded_df.groupBy(*LEVEL_KEYS)
        .agg(*sums)
        .where("n > 0")
        .withColumn("lam", penalty)
    )
    state_df = sums_df.selectExpr(
        *LEVEL_KEYS,
        "n",
        "lam",
        "effect",
        "residual - lam * effect AS pull",
        "error + lam * effect * effect AS loss",
    )
    return LevelTable.of(state_df, list(penalties), loss=F.sum("loss"))


@dataclass(frozen=True)
class _CommonLevels:
    """The most frequent levels, indexed by ``slot``, and their regularized Gram matrix."""

    slots: LevelTable
    gram: np.ndarray

    @classmethod
    def of(
        cls, df: DataFrame, cells: DataFrame, factors: Sequence[str], top_k: int
    ) -> "_CommonLevels":
        top_levels = (
            df.orderBy(F.desc("n"), *LEVEL_KEYS).select(*LEVEL_KEYS, "lam").take(top_k)
        )
        slot_rows = [
            (row.factor, row.level_text, slot) for slot, row in enumerate(top_levels)
        ]
        schema = "factor string, level_text string, slot int"
        slots = LevelTable.of(
            small_table(cells.sparkSession, slot_rows, schema), factors
        )

        index_pairs = combinations_with_replacement(range(len(factors)), 2)
        pairs_sql = ", ".join(
            f"struct(slot_{j} AS a, slot_{k} AS b)" for j, k in index_pairs
        )
        pairs_df = _join_levels_to_cells(slots, "slot", cells, factors).selectExpr(
            "n", f"inline(array({pairs_sql}))"
        )
        cooccurrences = pairs_df.dropna().groupBy("a", "b").agg(F.sum("n")).toArrow()
        a, b, counts = (column.to_numpy() for column in cooccurrences.columns)
        gram = np.zeros((len(top_levels), len(top_levels)))
        gram[a, b] = gram[b, a] = counts
        return cls(slots, gram + np.diag([row.lam for row in top_levels]))

    def mark(self, df: DataFrame) -> DataFrame:
        """Add each level's Gram matrix index ``slot``, which is null for rare levels."""
        return join_lookups(
            df, Lookup(self.slots.rows, LEVEL_KEYS, sum(self.slots.sizes.values()))
        )

    def precondition(self, state_df: DataFrame) -> tuple[np.ndarray, float, float]:
        """Return the common levels' preconditioned residual, rho, and an optimality gap bound.

        Rho is the dot product of the residual and the preconditioned residual over all levels. The
        bound follows from strong convexity: the penalties set a minimum curvature in any direction.
        """
        sums_df = state_df.groupBy("slot").agg(
            F.sum("pull"),
            F.expr("sum(pull * pull / lam)"),
            F.expr("sum(pull * pull / (n + lam))"),
        )
        residual = np.zeros(len(self.gram))
        rare_rho = 0.0
        gap = 0.0
        for slot, slot_residual, slot_gap, slot_rho in sums_df.collect():
            gap += slot_gap
            if slot is None:
                rare_rho = slot_rho
            else:
                residual[slot] = slot_residual
        step = np.linalg.solve(self.gram, residual)
        return step, float(residual @ step) + rare_rho, gap


def _with_hessian_product(
    state: LevelTable, cells: DataFrame, factors: Sequence[str]
) -> LevelTable:
    """Add ``response``, the decrease in each level's ``pull`` per unit step along ``direction``."""
    delta_sql = " + ".join(f"direction_{i}" for i in range(len(factors)))
    data_term_df = _join_levels_to_cells(state, "direction", cells, factors).select(
        F.expr(f"n * ({delta_sql}) AS response"), explode_levels(factors)
    )
    penalty_term_df = state.rows.selectExpr("*", "lam * direction AS response")
    terms_df = penalty_term_df.unionByName(data_term_df, allowMissingColumns=True)
    state_aggs = [
        F.max(name).alias(name) for name in state.rows.columns if name not in LEVEL_KEYS
    ]
    levels_df = terms_df.groupBy(*LEVEL_KEYS).agg(
        *state_aggs, F.sum("response").alias("response")
    )
    curvature = F.expr("sum(direction * response)")
    # A checkpoint would propagate Spark's size estimate, which every join multiplies: after a few
    # iterations it has millions of digits and planning stalls. Writing a table resets the estimate.
    return LevelTable.of(levels_df, factors, store=spool, curvature=curvature)


def _join_levels_to_cells(
    levels: LevelTable, column: str, cells: DataFrame, factors: Sequence[str]
) -> DataFrame:
    """Join a level column to the cells once per factor, as ``<column>_0``, ``<column>_1``, etc."""
    lookups = [
        levels.lookup(factor, F.col(column).alias(f"{column}_{i}"))
        for i, factor in enumerate(factors)
    ]
    return join_lookups(cells, *lookups)
