"""Jobs that ingest catalog CSV files extracted from the archive."""

from pyspark.sql import DataFrame, SparkSession

from starcast.catalog import workflows
from starcast.catalog.study import DEFAULT_SETTINGS, StudySettings
from starcast.plans.common import unpack_export
from starcast.schema import FACTORS, TARGET
from starcast.sources.archive import find_malformed_records
from starcast.sources.inputs import read_export_lines
from starcast.sources.table import Output


def csv_catalog_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the CSV files into a table, keeping malformed rows and assigning every row an ID."""
    output = Output(spark, output_dir)
    return workflows.load(spark, unpack_export(data_dir, output), output.path)


def csv_problem_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the CSV lines that do not match the schema, so that they can be fixed at the source."""
    return find_malformed_records(read_export_lines(spark, data_dir))


def csv_to_clean_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load, audit and clean the CSV files, and publish the clean catalog with its profile."""
    output = Output(spark, output_dir)
    return workflows.prepare(spark, unpack_export(data_dir, output), output.path)


def csv_to_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Load the CSV files, tune a model and score each app in one restartable run."""
    output = Output(spark, output_dir)
    scored_df = workflows.analyse(
        spark, unpack_export(data_dir, output), output.path, settings
    )
    return scored_df.select("row_id", "app", *FACTORS, TARGET, "split_name", "pred")


def csv_to_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build all report tables and metrics from the CSV files in one restartable run."""
    output = Output(spark, output_dir)
    return workflows.report(
        spark, unpack_export(data_dir, output), output.path, settings
    )
