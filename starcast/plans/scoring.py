"""Jobs that predict ratings and report on the predictions."""

from pyspark.sql import DataFrame, SparkSession

from starcast.catalog import cleaning, predictions
from starcast.catalog.study import (
    DEFAULT_SETTINGS,
    StudySettings,
    Study,
    filter_holdout,
)
from starcast.models.evaluation import calibration
from starcast.models.split import levels_only_in_train
from starcast.plans.common import open_study, open_full_study
from starcast.schema import FACTORS, TARGET
from starcast.sources.inputs import read_listings
from starcast.sources.table import Output


def catalog_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write every clean app with the published model's three effects and predicted rating."""
    output = Output(spark, output_dir)
    study = open_full_study(data_dir, output, settings)
    return output.table("scored_catalog").replace(
        study.published_model.score(study.catalog)
    )


def holdout_scores(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the published model's effects and prediction to every holdout app."""
    study = open_study(spark, data_dir, settings, "app")
    holdout_df = filter_holdout(study.rows).select("row_id", "app", *FACTORS, TARGET)
    return study.published_model.score(holdout_df)


def calibration_by_category(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each category's mean predicted and mean actual rating on the holdout set."""
    study = open_study(spark, data_dir, settings)
    return calibration(
        study.published_model.predict(filter_holdout(study.rows)), "category", TARGET
    )


def calibration_by_app(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare the predicted and the actual rating of each holdout app."""
    return calibration(holdout_scores(spark, data_dir, settings), "app", TARGET)


def prediction_summary(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarise the scored catalog per category, largest category first."""
    study = open_study(spark, data_dir, settings)
    return predictions.summary_by_category(study.published_model.predict(study.catalog))


def prediction_snapshot(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the first twenty scored apps, ordered by category."""
    study = open_study(spark, data_dir, settings, "app", "app_type")
    return predictions.snapshot(study.published_model.predict(study.catalog))


def unscored_levels(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """List factor levels unseen by the published model, which leave apps without a prediction."""
    return levels_only_in_train(open_study(spark, data_dir, settings).cells, FACTORS)


def unrated_app_predictions(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict a rating for each unrated app using the tuned model."""
    listings = read_listings(spark, data_dir)
    model = Study.of_listings(listings, settings=settings).tuning.model
    return model.predict(
        cleaning.get_unrated_apps(listings).select("row_id", "app", *FACTORS)
    )


def category_recommendations(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Recommend the top ten apps per category by the tuned model's predicted rating."""
    study = open_study(spark, data_dir, settings, "app")
    return predictions.recommend_apps(study.tuning.model.predict(study.catalog))


def similar_app_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write each app's five most similar apps by genre, highest predicted rating first."""
    study = open_study(spark, data_dir, settings, "app")
    similar_apps = predictions.find_similar_apps(
        study.tuning.model.predict(study.catalog)
    )
    return Output(spark, output_dir).table("similar_apps").replace(similar_apps)
