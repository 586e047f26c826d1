"""Backfill jobs that run the streaming queries until all stored input has been processed."""

import math

from pyspark.sql import DataFrame, SparkSession

from starcast.catalog.predictions import fit_catalog_model
from starcast.models.additive import AdditiveModel
from starcast.plans.common import read_clean_catalog
from starcast.sources.archive import land_new_files
from starcast.sources.feed import DEFAULT_BATCHES, land_new_updates, stream_updates
from starcast.sources.folders import Folder
from starcast.sources.inputs import read_export_lines, read_updates
from starcast.sources.table import Output
from starcast.streaming.ingest import CsvIngest, FirstRatedListings
from starcast.streaming.monitoring import DailyAudit, DailyError
from starcast.streaming.scoring import FeedScoring, LiveCategoryEffects


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Ingest CSV files as they land, routing each row to the rated table or to quarantine."""
    output = Output(spark, output_dir)
    job = CsvIngest(output)
    landing = f"{output.path}/csv_landing"
    land_new_files(read_export_lines(spark, data_dir), landing)
    job.start(landing, _files_per_batch(spark, landing, batches)).awaitTermination()
    return job.read()


def stream_daily_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Monitor the feed's data quality by counting audit defects per crawl day."""
    output = Output(spark, output_dir)
    job = DailyAudit(output)
    job.start(_replay_feed(data_dir, output, batches)).awaitTermination()
    return job.read()


def stream_first_rated(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Clean and deduplicate the streaming feed, keeping each app's earliest rated listing."""
    output = Output(spark, output_dir)
    job = FirstRatedListings(output)
    job.start(_replay_feed(data_dir, output, batches)).awaitTermination()
    return job.read()


def stream_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Predict a rating for each incoming listing using the saved catalog model."""
    output = Output(spark, output_dir)
    job = FeedScoring(output, _load_or_fit_model(data_dir, output))
    job.start(_replay_feed(data_dir, output, batches)).awaitTermination()
    return job.read()


def stream_daily_error(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Monitor the saved model's error, bias and coverage gaps on the feed per crawl day."""
    output = Output(spark, output_dir)
    job = DailyError(output, _load_or_fit_model(data_dir, output))
    job.start(_replay_feed(data_dir, output, batches)).awaitTermination()
    return job.read()


def stream_category_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Continuously update the category effects, using only the latest rating of each app."""
    output = Output(spark, output_dir)
    job = LiveCategoryEffects(output)
    job.start(_replay_feed(data_dir, output, batches)).awaitTermination()
    return job.read()


def _replay_feed(data_dir: str, output: Output, batches: int) -> DataFrame:
    spark = output.spark
    landing = f"{output.path}/landing"
    land_new_updates(read_updates(spark, data_dir), landing, batches)
    return stream_updates(spark, landing, _files_per_batch(spark, landing, batches))


def _files_per_batch(spark: SparkSession, landing: str, batches: int) -> int:
    num_data_files = (
        Folder(spark, landing).file_count() - 1
    )  # Exclude the success marker.
    return max(1, math.ceil(num_data_files / batches))


def _load_or_fit_model(data_dir: str, output: Output) -> AdditiveModel:
    """Load the model from ``output``. If it is missing, fit it on the clean catalog and save it."""
    model_table = output.table("catalog_model")
    if not model_table.exists():
        fit_catalog_model(read_clean_catalog(output.spark, data_dir)).save(model_table)
    return AdditiveModel.load(model_table)
