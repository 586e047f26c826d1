"""Shared helpers for loading job inputs.

A job that needs only the clean catalog reads it from the data directory if an earlier job has
materialized it there, and otherwise cleans the raw listings.
"""

from pyspark.sql import DataFrame, SparkSession

from starcast.catalog.cleaning import clean
from starcast.catalog.study import StudySettings, Study, narrowed
from starcast.sources.archive import unpack_once
from starcast.sources.folders import fingerprint
from starcast.sources.inputs import (
    export_lines_path,
    listings_fingerprint,
    read_export_lines,
    read_listings,
    read_stored_clean_catalog,
)
from starcast.sources.table import Output, compute_write_fingerprint


def read_clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored clean catalog if available, otherwise derive it from the raw listings."""
    stored_df = read_stored_clean_catalog(spark, data_dir)
    return clean(read_listings(spark, data_dir)) if stored_df is None else stored_df


def materialize_clean_catalog(data_dir: str, output: Output) -> DataFrame:
    """Return the ``clean_catalog`` output table, writing it first if it is missing or stale."""
    spark = output.spark
    table = output.table("clean_catalog")
    return table.refresh(
        listings_fingerprint(spark, data_dir),
        lambda: read_clean_catalog(spark, data_dir),
    )


def open_study(
    spark: SparkSession, data_dir: str, settings: StudySettings, *extra_columns: str
) -> Study:
    """Create a study of the clean catalog with the model columns and ``extra_columns``."""
    stored_df = read_stored_clean_catalog(spark, data_dir)
    if stored_df is None:
        return Study.of_listings(
            read_listings(spark, data_dir), extra_columns, settings
        )
    return Study(narrowed(stored_df, extra_columns), settings)


def open_full_study(data_dir: str, output: Output, settings: StudySettings) -> Study:
    """Create a study with all columns. If cleaning is needed, save the result for later jobs."""
    stored_df = read_stored_clean_catalog(output.spark, data_dir)
    return Study(
        materialize_clean_catalog(data_dir, output) if stored_df is None else stored_df,
        settings,
    )


def unpack_export(data_dir: str, output: Output) -> str:
    """Extract the archived CSV files under the output directory and return their path."""
    write_fingerprint = compute_write_fingerprint(
        fingerprint(output.spark, export_lines_path(data_dir))
    )
    return unpack_once(
        read_export_lines(output.spark, data_dir),
        f"{output.path}/csv_files",
        write_fingerprint,
    )
