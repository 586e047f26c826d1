"""Ridge regression on any number of categorical inputs, tuned on the training data.

Each input has its own penalty, so an uninformative input is shrunk towards zero without
over-regularizing the others.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.labels import unpivot_columns
from starcast.models.additive import DEFAULT_PENALTY, AdditiveModel
from starcast.models.joint import fit_jointly
from starcast.models.levels import level_text
from starcast.operators.cells import aggregate_to_cells
from starcast.sources.scratch import spool

CANDIDATE_PENALTIES = np.geomspace(1, 4096, 25)

# Convergence tolerances, relative to the minimum loss. The initial fit is only used to select the
# penalties, and 0.1% of the final loss is far less than a holdout set could detect.
_INITIAL_TOLERANCE = 0.03
_FINAL_TOLERANCE = 0.001


def fit_linear(df: DataFrame, target: str, factors: Sequence[str]) -> AdditiveModel:
    """Fit an initial model, use it to select the penalties, then refit one weight per level."""
    cells = spool(aggregate_to_cells(df, factors, target))
    default_penalties = dict.fromkeys(factors, DEFAULT_PENALTY)
    initial_model = fit_jointly(
        cells, default_penalties, tolerance=_INITIAL_TOLERANCE
    ).model
    penalties = default_penalties | leave_one_out_penalties(initial_model, cells)
    return fit_jointly(
        cells, penalties, start=initial_model, tolerance=_FINAL_TOLERANCE
    ).model


def leave_one_out_penalties(model: AdditiveModel, cells: DataFrame) -> dict[str, float]:
    """Select each factor's penalty by leave-one-out cross-validation within its levels.

    The other factors' effects are held fixed. For a level with ``n`` rows whose partial residuals
    have sum ``S`` and sum of squares ``Q``, the leave-one-out squared error at penalty ``lam`` is::

        ((n + lam)^2 * Q - (n + 2 * lam) * S^2) / (n - 1 + lam)^2

    Levels of equal size can therefore be aggregated, and one pass evaluates every candidate
    penalty for every factor.
    """
    residual = F.col("mean") - model.predictions()[-1]
    partial_residuals = {
        term.factor: F.struct(
            level_text(term.factor).alias("level_text"),
            (residual + F.col(term.column)).alias("miss"),
        )
        for term in model.terms
    }
    level_stats_df = (
        model.explain(cells)
        .select("n", "spread", unpivot_columns(partial_residuals, "factor", "part"))
        .groupBy("factor", "part.level_text")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("sum(n * part.miss) AS s"),
            F.expr("sum(spread + n * part.miss * part.miss) AS q"),
        )
    )
    error_sql = "(pow(n + lam, 2) * q - (n + 2 * lam) * ss) / pow(n - 1 + lam, 2)"
    errors_df = (
        level_stats_df.groupBy("factor", "n")
        .agg(F.expr("sum(q) AS q"), F.expr("sum(s * s) AS ss"))
        .withColumn("lam", F.explode(F.lit(CANDIDATE_PENALTIES)))
        .groupBy("factor", "lam")
        .agg(F.expr(f"sum({error_sql}) AS error"))
    )
    return dict(
        errors_df.groupBy("factor")
        .agg(F.min_by("lam", F.struct("error", "lam")))
        .collect()
    )
