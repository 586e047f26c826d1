"""Jobs that fit, tune and save rating models."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starcast.catalog import assessment, challengers, predictions
from starcast.catalog.study import DEFAULT_SETTINGS, StudySettings, filter_train
from starcast.models.additive import AdditiveModel, fit
from starcast.models.evaluation import with_residuals
from starcast.models.joint import fit_jointly
from starcast.models.validation import cross_validate
from starcast.operators.cells import aggregate_to_cells
from starcast.plans.common import open_study, read_clean_catalog
from starcast.schema import FACTORS, TARGET
from starcast.session import small_table
from starcast.sources.scratch import checkpoint
from starcast.sources.table import Output


def plain_effects(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit the unpenalised category, install tier and genres effects on the training set."""
    return open_study(spark, data_dir, settings).plain_model.effects().drop("lam")


def train_residuals(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each training app's residual after each term of the unpenalised model."""
    study = open_study(spark, data_dir, settings, "app")
    return with_residuals(study.plain_model, filter_train(study.rows), TARGET).drop(
        *FACTORS
    )


def shrunk_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str = TARGET,
    penalties: Mapping[str, float] = predictions.DEFAULT_PENALTIES,
) -> DataFrame:
    """Fit the additive model on the full clean catalog with the given penalties, and save it."""
    model_table = Output(spark, output_dir).table("catalog_model")
    predictions.fit_catalog_model(
        read_clean_catalog(spark, data_dir), target, penalties
    ).save(model_table)
    return AdditiveModel.load(model_table).effects().drop("lam")


def penalty_curves(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the holdout error at every candidate penalty, for each of the three effects."""
    return open_study(spark, data_dir, settings).tuning.curves(spark)


def best_penalties(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Select each effect's penalty sequentially by minimising holdout error."""
    return open_study(spark, data_dir, settings).tuning.choices(spark)


def cross_validated_penalties(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Select the penalties by five-fold cross-validation, so every app is used for validation."""
    return cross_validate(
        read_clean_catalog(spark, data_dir), TARGET, FACTORS, settings.grid
    )


def joint_penalty_search(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Refine the three penalties by coordinate descent until the holdout error stops improving."""
    return assessment.refine_penalties(open_study(spark, data_dir, settings))


def tuned_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit the model on the training set with the tuned penalties, and save it."""
    model_table = Output(spark, output_dir).table("tuned_model")
    open_study(spark, data_dir, settings).tuning.model.save(model_table)
    return AdditiveModel.load(model_table).effects()


def holdout_refit_effects(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the effects of the published model, which is refitted on the holdout set."""
    return open_study(spark, data_dir, settings).published_model.effects()


def joint_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the three effects jointly until convergence, and write the loss of each iteration."""
    cells = checkpoint(
        aggregate_to_cells(read_clean_catalog(spark, data_dir), FACTORS, TARGET)
    )
    penalties = predictions.DEFAULT_PENALTIES
    joint_fit = fit_jointly(cells, penalties, start=fit(cells, penalties))
    schema = "iteration int, loss double, gap double, settled boolean"
    history_df = small_table(spark, joint_fit.history, schema)
    Output(spark, output_dir).table("joint_fit_history").replace(history_df)
    return joint_fit.model.effects().drop("lam")


def interaction_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find factor level combinations rated higher or lower than the additive model predicts."""
    return predictions.compute_interaction_effects(read_clean_catalog(spark, data_dir))


def linear_rating_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare the additive model with a ridge regression on seven features."""
    study = open_study(spark, data_dir, settings, *challengers.LINEAR_COLUMNS)
    return challengers.run_linear_challenger(study, Output(spark, output_dir))


def nonlinear_rating_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare the additive model with a random forest on ten features, allowing interactions."""
    study = open_study(spark, data_dir, settings, *challengers.FOREST_COLUMNS)
    return challengers.run_forest_challenger(study, Output(spark, output_dir))
