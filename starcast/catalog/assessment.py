"""Evaluate the study's models and the reliability of their error estimates."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.catalog.study import Study, filter_holdout, filter_train
from starcast.functions.labels import unpivot_columns
from starcast.functions.numbers import digit_count
from starcast.models.additive import fit
from starcast.models.evaluation import error_summary, leaderboard_steps, stage_errors
from starcast.models.penalty_search import refine
from starcast.models.selection import screen_candidates, select_forward
from starcast.operators.bootstrap import bootstrap_means
from starcast.operators.cells import as_cells, aggregate_to_cells
from starcast.schema import FACTORS, TARGET
from starcast.session import small_table
from starcast.sources.scratch import spool

# The names of the leaderboard's seven models, in step order.
METHODS = (
    "Just the average",
    "Category Effect Model",
    "Category + Installs Effects Model",
    "Category + Installs +genres Effects Model",
    "Regularized Category Effect Model",
    "Regularized Category + Installs Effect Model",
    "Regularized Category + Installs + Genres Effect Model",
)

# Candidate factors not used by the model, and their source columns in the clean catalog.
_CANDIDATE_STRING_COLUMNS = (
    "app_type",
    "content_rating",
    "android_ver",
    "price",
    "app_size",
)
CANDIDATE_FACTORS = (*_CANDIDATE_STRING_COLUMNS, "review_digits")
CANDIDATE_COLUMNS = (*_CANDIDATE_STRING_COLUMNS, "reviews")

# Absolute error thresholds, in stars, used to measure prediction coverage.
ERROR_TOLERANCES = (0.1, 0.2, 0.4, 1.0)


def leaderboard(study: Study) -> DataFrame:
    """Return ``(step, method, lam, rmse)`` for the seven models, evaluated on the same holdout."""
    unregularised, tuning = study.fit_models()
    results = leaderboard_steps(
        stage_errors(unregularised, filter_holdout(study.cells)), tuning
    )
    rows = [
        (step, method, *result)
        for step, (method, result) in enumerate(
            zip(METHODS, results, strict=True), start=1
        )
    ]
    return small_table(
        study.spark, rows, "step int, method string, lam double, rmse double"
    )


def bootstrap_rmse_intervals(study: Study) -> DataFrame:
    """Return each model's 95% bootstrap interval as ``(step, n, rmse, rmse_low, rmse_high)``."""
    unregularised, tuning = study.fit_models()
    holdout = unregularised.explain(filter_holdout(study.rows)).select(
        "row_id", TARGET, *FACTORS, F.array(*unregularised.predictions()).alias("plain")
    )
    predictions = [
        *(F.col("plain")[stage] for stage in range(len(FACTORS) + 1)),
        *tuning.model.predictions()[1:],
    ]
    squared_errors = [(F.col(TARGET) - prediction) ** 2 for prediction in predictions]
    means = bootstrap_means(
        tuning.model.explain(holdout), squared_errors, "row_id", study.settings.seed
    )
    return means.selectExpr(
        "position + 1 AS step",
        "n",
        "sqrt(mean) AS rmse",
        # Round for reproducibility: floating-point summation order varies between runs.
        "round(sqrt(low), 10) AS rmse_low",
        "round(sqrt(high), 10) AS rmse_high",
    )


def compute_errors_by_reviews(study: Study) -> DataFrame:
    """Aggregate the tuned model's holdout errors by order of magnitude of the review count."""
    error = F.col(TARGET) - F.col("pred")
    scored = study.tuning.model.predict(_with_review_digits(filter_holdout(study.rows)))
    return scored.groupBy("review_digits").agg(
        F.count("*").alias("n"),
        F.avg(error).alias("mean_error"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.count_if(F.abs(error) > 1).alias("n_over_one"),
    )


def calibration_coverage(
    study: Study, tolerances: Sequence[float] = ERROR_TOLERANCES
) -> DataFrame:
    """Count the holdout categories and apps that each model predicts within each tolerance.

    Returns ``n``, ``n_within`` and their ratio ``share`` per ``model``, ``unit`` and ``max_error``.
    """
    scored = study.tuning.model.predict(filter_holdout(study.rows), "tuned")
    scored = study.published_model.predict(scored, "published")
    errors_by_model = {
        name: F.col(TARGET) - F.col(name) for name in ("tuned", "published")
    }
    app_errors = scored.select(
        "category", unpivot_columns(errors_by_model, "model", "miss")
    )
    category_errors = app_errors.groupBy("category", "model").agg(
        F.avg("miss").alias("miss")
    )
    errors = app_errors.withColumn("unit", F.lit("app")).unionByName(
        category_errors.withColumn("unit", F.lit("category"))
    )
    return (
        errors.withColumn("max_error", F.explode(F.lit(list(tolerances))))
        .groupBy("model", "unit", "max_error")
        .agg(
            F.count("*").alias("n"),
            F.expr("count_if(abs(miss) <= max_error) AS n_within"),
        )
        .withColumn("share", F.expr("n_within / n"))
    )


def measure_leakage(study: Study) -> DataFrame:
    """Evaluate the model fitted on train and the model refitted on the holdout on both splits."""
    models = {"train": study.tuning.model, "holdout": study.published_model}
    split_metrics = [
        F.struct(F.lit(split_name).alias("judged_on"), *error_summary(condition))
        for split_name, condition in (("train", "NOT held"), ("holdout", "held"))
    ]
    evaluations = [
        model.predict(study.cells)
        .agg(F.array(*split_metrics).alias("sides"))
        .select(F.lit(fitted_on).alias("fitted_on"), F.inline("sides"))
        for fitted_on, model in models.items()
    ]
    return reduce(DataFrame.unionByName, evaluations)


def evaluate_nested_split(study: Study) -> DataFrame:
    """Tune on a validation split within train, reserving the holdout for the final test."""
    inner_study = Study(
        spool(filter_train(study.rows)),
        replace(study.settings, seed=study.settings.seed + 1),
    )
    final_model = fit(filter_train(study.cells), inner_study.tuning.model.penalties)
    test_errors = stage_errors(final_model, filter_holdout(study.cells))[()]
    rows = [
        (stage, sweep.factor, *sweep.best(), test_errors[stage])
        for stage, sweep in enumerate(inner_study.tuning.sweeps, start=1)
    ]
    schema = (
        "stage int, factor string, lam double, tuning_rmse double, test_rmse double"
    )
    return small_table(study.spark, rows, schema)


def refine_penalties(study: Study) -> DataFrame:
    """Return one row: coordinate-wise optimal penalties, their RMSE and the one-pass greedy RMSE."""
    refined = refine(study.cells, study.tuning)
    columns = [
        *(f"lam_{factor}" for factor in refined.penalties),
        "rmse",
        "greedy_rmse",
    ]
    row = (*refined.penalties.values(), refined.rmse, refined.greedy_rmse)
    return small_table(
        study.spark, [row], ", ".join(f"{name} double" for name in columns)
    )


def evaluate_candidate_factors(
    study: Study, candidates: Sequence[str] = CANDIDATE_FACTORS
) -> DataFrame:
    """Return ``(factor, n_levels, rmse)`` for each candidate added separately to the tuned model."""
    cells = as_cells(_with_review_digits(study.rows), TARGET)
    trials = screen_candidates(study.tuning.model, cells, candidates)
    return small_table(
        study.spark, trials, "factor string, n_levels bigint, rmse double"
    )


def run_forward_selection(
    study: Study, candidates: Sequence[str] = (*FACTORS, *CANDIDATE_FACTORS)
) -> DataFrame:
    """Run forward selection from the mean-only model and return ``(round_no, factor, rmse)``."""
    cells = spool(
        aggregate_to_cells(
            _with_review_digits(study.rows), ["held", *candidates], TARGET
        )
    )
    selection_path = select_forward(cells, candidates)
    steps = [(round_no, *step) for round_no, step in enumerate(selection_path)]
    return small_table(study.spark, steps, "round_no int, factor string, rmse double")


def _with_review_digits(df: DataFrame) -> DataFrame:
    return df.withColumn("review_digits", digit_count(F.col("reviews")))
