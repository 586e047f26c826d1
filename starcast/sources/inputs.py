"""Readers for the four input tables, each a Parquet file or folder in the data folder."""

from pyspark.sql import DataFrame, SparkSession

from starcast.schema import CLEAN_SCHEMA, require_listing_columns, require_schema
from starcast.sources.folders import SUCCESS_MARKER, Folder, fingerprint
from starcast.sources.table import Table, compute_write_fingerprint


def listings_path(spark: SparkSession, data_dir: str) -> str:
    """Return the raw catalog path, falling back to a job's completed ``raw_catalog`` output."""
    folder = Folder(spark, data_dir)
    if not folder.holds("app_listings.parquet") and folder.holds(
        f"raw_catalog/{SUCCESS_MARKER}"
    ):
        return f"{data_dir}/raw_catalog"
    return f"{data_dir}/app_listings.parquet"


def export_lines_path(data_dir: str) -> str:
    """Return the path of the CSV archive."""
    return f"{data_dir}/export_lines.parquet"


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw catalog: one row per crawl of an app, ordered by a unique ``row_id``."""
    return require_listing_columns(spark.read.parquet(listings_path(spark, data_dir)))


def listings_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Return the fingerprint used to label tables built from the current raw catalog."""
    return compute_write_fingerprint(fingerprint(spark, listings_path(spark, data_dir)))


def read_stored_clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Read ``clean_catalog``, or return None if it is missing or stale against the raw catalog."""
    table = Table(spark, f"{data_dir}/clean_catalog")
    if not table.exists():
        return None
    has_listings = Folder(spark, listings_path(spark, data_dir)).exists()
    if has_listings and table.label() != listings_fingerprint(spark, data_dir):
        return None
    return require_schema(table.read(), CLEAN_SCHEMA)


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed of listings crawled later. Rows sharing an ``update_id`` are redeliveries."""
    return require_listing_columns(
        spark.read.parquet(f"{data_dir}/listing_updates.parquet")
    )


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived catalog CSV files as ``file_name``, ``line_id`` and ``line_text``."""
    return spark.read.parquet(export_lines_path(data_dir))


def read_row_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the analysts' lists of selected catalog rows as ``list_name`` and ``row_id``."""
    return spark.read.parquet(f"{data_dir}/row_picks.parquet")
