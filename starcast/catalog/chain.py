"""The analysis pipeline as separate jobs for a scheduler, connected by intermediate tables.

Each job takes an input directory and an output directory, which may be the same. A job fails if an
input table is partially written, or if a required column is missing or has the wrong type.

    raw_catalog -> clean_catalog -> train, holdout -> published_model -> scored_catalog
                -> prediction_summary
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starcast.catalog import cleaning, maintenance, predictions, subsets
from starcast.catalog.study import (
    DEFAULT_SETTINGS,
    StudySettings,
    Study,
    refit_on_holdout,
    with_split_name,
)
from starcast.models.additive import SAVED_MODEL_SCHEMA, AdditiveModel
from starcast.models.tuning import tune
from starcast.operators.cells import aggregate_to_cells
from starcast.operators.id_sets import IdSet
from starcast.schema import (
    CLEAN_SCHEMA,
    FACTORS,
    RAW_SCHEMA,
    SCORED_SCHEMA,
    TARGET,
    require_schema,
)
from starcast.sources.folders import fingerprint
from starcast.sources.scratch import checkpoint
from starcast.sources.table import Output, compute_write_fingerprint


def clean(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Clean ``raw_catalog`` and write ``clean_catalog``."""
    listings = _read(spark, input_dir, "raw_catalog", RAW_SCHEMA)
    write_fingerprint = compute_write_fingerprint(
        fingerprint(spark, f"{input_dir}/raw_catalog")
    )
    return (
        Output(spark, output_dir)
        .table("clean_catalog")
        .replace(cleaning.clean(listings), write_fingerprint)
    )


def split(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Split ``clean_catalog`` into the ``train`` and ``holdout`` tables."""
    study = Study(_read(spark, input_dir, "clean_catalog", CLEAN_SCHEMA), settings)
    return with_split_name(subsets.write_split(study, Output(spark, output_dir)))


def refit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Tune on ``train`` and ``holdout``, refit on the holdout, and save ``published_model``."""
    train, holdout = (
        _read(spark, input_dir, name, CLEAN_SCHEMA).select(
            *FACTORS, TARGET, F.expr(f"{is_holdout} held")
        )
        for name, is_holdout in (("train", False), ("holdout", True))
    )
    cells = checkpoint(
        aggregate_to_cells(train.union(holdout), [*FACTORS, "held"], TARGET)
    )
    model = refit_on_holdout(tune(cells, FACTORS, settings.grid).model, cells)
    model.save(Output(spark, output_dir).table("published_model"))
    return model.effects()


def score(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Score ``clean_catalog`` with ``published_model`` and write ``scored_catalog``."""
    _read(spark, input_dir, "published_model", StructType.fromDDL(SAVED_MODEL_SCHEMA))
    model = AdditiveModel.load(Output(spark, input_dir).table("published_model"))
    scored = model.score(_read(spark, input_dir, "clean_catalog", CLEAN_SCHEMA))
    return Output(spark, output_dir).table("scored_catalog").replace(scored)


def summarise_scores(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Aggregate ``scored_catalog`` by category and write ``prediction_summary``."""
    scored = _read(spark, input_dir, "scored_catalog", SCORED_SCHEMA)
    summary = predictions.summary_by_category(scored)
    return Output(spark, output_dir).table("prediction_summary").replace(summary)


def reanalyse_with_updates(
    listings: DataFrame,
    updates: DataFrame,
    output: Output,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run all five jobs before and after appending the updates, and join old and new predictions."""
    raw_table = output.table("raw_catalog")
    stored = raw_table.replace(maintenance.with_null_update_id(listings))
    first_run = _run_all_jobs(output, settings).selectExpr(
        "row_id", "split_name AS old_split_name", "pred AS old_pred"
    )
    old_predictions = output.table("earlier_predictions").replace(first_run)

    raw_table.replace(
        stored.unionByName(maintenance.get_rows_to_append(stored, updates))
    )
    joined = _run_all_jobs(output, settings).join(old_predictions, "row_id", "left")
    return joined.select(
        "row_id", "app", TARGET, "old_split_name", "old_pred", "split_name", "pred"
    )


def _run_all_jobs(output: Output, settings: StudySettings) -> DataFrame:
    """Run all jobs in one directory and return the predictions with each row's split name."""
    job_args = output.spark, output.path, output.path
    clean(*job_args)
    split(*job_args, settings)
    refit(*job_args, settings)
    scored = score(*job_args).select("row_id", "app", TARGET, "pred")
    summarise_scores(*job_args)
    return with_split_name(
        IdSet.of(output.table("holdout").read()).mark(scored, "held")
    )


def _read(
    spark: SparkSession, input_dir: str, table_name: str, schema: StructType
) -> DataFrame:
    return require_schema(Output(spark, input_dir).table(table_name).read(), schema)
