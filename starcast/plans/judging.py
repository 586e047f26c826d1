"""Jobs that evaluate rating models and check the robustness of the results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starcast.catalog import assessment
from starcast.catalog.predictions import DEFAULT_PENALTIES
from starcast.catalog.study import DEFAULT_SETTINGS, StudySettings
from starcast.models import validation
from starcast.models.additive import DEFAULT_PENALTY
from starcast.models.split import repeated_split_cells
from starcast.plans.common import open_study
from starcast.schema import FACTORS, TARGET
from starcast.sources.inputs import read_row_picks
from starcast.sources.table import Output

REPEAT_SEEDS = (1, 2, 3, 4, 5)


def model_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Clean, split, fit and tune, then write the holdout errors of the seven rating models."""
    leaderboard = assessment.leaderboard(open_study(spark, data_dir, settings))
    return Output(spark, output_dir).table("model_leaderboard").replace(leaderboard)


def rmse_bootstrap_interval(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each RMSE on the leaderboard."""
    return assessment.bootstrap_rmse_intervals(open_study(spark, data_dir, settings))


def repeated_holdout_error(
    spark: SparkSession,
    data_dir: str,
    settings: StudySettings = DEFAULT_SETTINGS,
    seeds: Sequence[int] = REPEAT_SEEDS,
) -> DataFrame:
    """Recompute the split and the leaderboard with several seeds to show sampling variability."""
    catalog = open_study(spark, data_dir, settings).catalog
    cells = repeated_split_cells(
        catalog, TARGET, FACTORS, seeds, settings.holdout_share
    )
    return validation.compare_seeds(cells, FACTORS, seeds, settings.grid)


def untouched_test_error(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the error without leakage: tune within the training set, test on the holdout."""
    return assessment.evaluate_nested_split(open_study(spark, data_dir, settings))


def refit_leakage_check(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure the optimistic bias in the published model's error from refitting on the holdout."""
    return assessment.measure_leakage(open_study(spark, data_dir, settings))


def error_by_review_band(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the error by review count band, to check if it is higher for rarely reviewed apps."""
    return assessment.compute_errors_by_reviews(
        open_study(spark, data_dir, settings, "reviews")
    )


def calibration_coverage(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the holdout categories and apps whose predictions are within a given tolerance."""
    return assessment.calibration_coverage(open_study(spark, data_dir, settings))


def listed_holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the model on each analyst-selected holdout set, training on all other apps."""
    catalog = open_study(spark, data_dir, DEFAULT_SETTINGS).catalog
    row_picks = read_row_picks(spark, data_dir)
    return validation.evaluate_listed_holdouts(
        catalog, row_picks, TARGET, DEFAULT_PENALTIES
    )


def effect_order_comparison(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Tune and evaluate the model for all six permutations of its three effects."""
    cells = open_study(spark, data_dir, settings).cells
    return validation.compare_orders(cells, FACTORS, settings.grid)


def fourth_effect_screening(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Evaluate each unused feature as a candidate fourth effect for the tuned model."""
    study = open_study(spark, data_dir, settings, *assessment.CANDIDATE_COLUMNS)
    return assessment.evaluate_candidate_factors(study)


def forward_effect_selection(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run forward selection, adding the best remaining feature until none improves the model."""
    study = open_study(spark, data_dir, settings, *assessment.CANDIDATE_COLUMNS)
    return assessment.run_forward_selection(study)


def per_category_models(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a separate model per category and compare it with the global model."""
    study = open_study(spark, data_dir, settings)
    penalties = dict.fromkeys(("installs", "genres"), DEFAULT_PENALTY)
    return validation.compare_segment_models(
        study.cells, "category", penalties, study.tuning.model
    )
