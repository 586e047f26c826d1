"""Feature selection for the additive model, based on holdout RMSE."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.models.additive import DEFAULT_PENALTY, AdditiveModel, fit_mean
from starcast.models.evaluation import stage_errors
from starcast.models.tuning import level_totals

# A factor is added only if it reduces the holdout RMSE by more than this threshold.
MIN_GAIN = 0.0001

_TIE_TOLERANCE = 1e-13


class CandidateResult(NamedTuple):
    """A candidate factor, its number of training levels, and the holdout RMSE after adding it."""

    factor: str
    n_levels: int
    rmse: float | None


def screen_candidates(
    model: AdditiveModel,
    cells: DataFrame,
    candidates: Sequence[str],
    penalty: float = DEFAULT_PENALTY,
) -> list[CandidateResult]:
    """Evaluate adding each candidate to ``model`` separately, in one pass over the split's cells."""
    return _evaluate_candidates(
        level_totals(model, cells, candidates).rows, candidates, penalty
    )


def select_forward(
    cells: DataFrame,
    candidates: Sequence[str],
    penalty: float = DEFAULT_PENALTY,
    min_gain: float = MIN_GAIN,
) -> list[tuple[str | None, float | None]]:
    """Run greedy forward selection, breaking ties in favour of the first candidate listed.

    Returns each selected factor and the resulting holdout RMSE, starting with the mean-only baseline.
    """
    model = fit_mean(cells.where("NOT held"))
    (current_rmse,) = stage_errors(model, cells.where("held"))[()]
    steps = [(None, current_rmse)]
    remaining = list(candidates)
    while remaining and current_rmse is not None:
        totals = level_totals(model, cells, remaining)
        results = _evaluate_candidates(totals.rows, remaining, penalty)
        best_rmse = min(result.rmse for result in results)
        if not current_rmse - best_rmse > min_gain:
            break
        factor, _, current_rmse = next(
            result for result in results if result.rmse <= best_rmse + _TIE_TOLERANCE
        )
        model = model.with_term(factor, totals, penalty)
        steps.append((factor, current_rmse))
        remaining.remove(factor)
    return steps


def _evaluate_candidates(
    totals: DataFrame, candidates: Sequence[str], penalty: float
) -> list[CandidateResult]:
    effect = F.zeroifnull(F.try_divide("residual", F.col("n") + penalty))
    sse_expr = "sum(held_error - b * (2 * held_residual - held_n * b))"
    scores_df = (
        totals.withColumn("b", effect)
        .groupBy("factor")
        .agg(
            F.expr("count_if(n > 0)"),
            F.expr(f"sqrt(try_divide(abs({sse_expr}), sum(held_n)))"),
        )
    )
    results = {row["factor"]: CandidateResult(*row) for row in scores_df.collect()}
    return [
        results.get(factor, CandidateResult(factor, 0, None)) for factor in candidates
    ]
