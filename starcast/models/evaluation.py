"""Evaluation metrics and diagnostics for fitted models."""

from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.models.additive import AdditiveModel
from starcast.models.tuning import Tuning
from starcast.operators.cells import rmse, row_count


def stage_errors(
    model: AdditiveModel, cells: DataFrame
) -> Mapping[tuple, list[float | None]]:
    """Return each model group's RMSE for the mean alone and after each successive term.

    An ungrouped model has the key ``()``. Errors are ``None`` for a group with no cells. One row
    per group is collected to the driver, so group by parameters such as seeds, not by data values.
    """
    stages = model.predictions()
    errors_df = model.explain(cells).groupBy(*model.by).agg(F.array(*map(rmse, stages)))
    errors_by_group = {tuple(group): errors for *group, errors in errors_df.collect()}
    return defaultdict(lambda: [None] * len(stages), errors_by_group)


def leaderboard_steps(
    unpenalized_errors: Mapping[tuple, Sequence[float | None]],
    tuning: Tuning,
    *group: Hashable,
) -> list[tuple[float | None, float | None]]:
    """Return ``(penalty, rmse)`` for the mean, each unpenalized stage and each tuned stage."""
    baseline_error, *term_errors = unpenalized_errors[group]
    return [
        (None, baseline_error),
        *((0.0, error) for error in term_errors),
        *(sweep.best(*group) for sweep in tuning.sweeps),
    ]


def error_summary(condition: str = "true") -> list[Column]:
    """Return the ``n``, ``n_scored``, ``rmse_scored`` and ``rmse`` aggregates for scored cells.

    ``rmse_scored`` ignores null predictions; ``rmse`` is null if any prediction is null.
    """
    is_scored = f"({condition}) AND pred IS NOT NULL"
    prediction = F.col("pred")
    return [
        row_count(condition).alias("n"),
        row_count(is_scored).alias("n_scored"),
        rmse(prediction, is_scored).alias("rmse_scored"),
        rmse(prediction, condition).alias("rmse"),
    ]


def calibration(scored_df: DataFrame, key: str, target: str) -> DataFrame:
    """Return the mean prediction ``p``, mean target ``r`` and ``diff`` (r - p) for each key."""
    means_df = scored_df.groupBy(key).agg(
        F.avg("pred").alias("p"), F.avg(target).alias("r")
    )
    return means_df.withColumn("diff", F.expr("r - p"))


def with_residuals(model: AdditiveModel, df: DataFrame, target: str) -> DataFrame:
    """Add residual columns: ``after_mean`` and one ``after_<factor>`` per term."""
    stage_names = ["mean", *model.penalties]
    residuals = [
        (F.col(target) - prediction).alias(f"after_{name}")
        for name, prediction in zip(stage_names, model.predictions())
    ]
    return model.explain(df).select(*df.columns, *residuals)
