"""Jobs that check the catalog's data quality and analyse duplicate apps."""

from pyspark.sql import DataFrame, SparkSession

from starcast.catalog import audit, cleaning, duplicates
from starcast.plans.common import read_clean_catalog
from starcast.sources.inputs import read_listings
from starcast.sources.scratch import spool


def catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw catalog's rows and columns, and the rows with each known defect."""
    return audit.defect_counts(read_listings(spark, data_dir))


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every catalog column at the raw, checked and clean stages."""
    listings = read_listings(spark, data_dir)
    return audit.structure_by_stage(listings, spool(cleaning.clean(listings)))


def non_numeric_review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full raw rows whose review count is not numeric."""
    return audit.non_numeric_reviews(read_listings(spark, data_dir))


def suspect_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row that matches a defect pattern, once per matching pattern."""
    return audit.suspects(read_listings(spark, data_dir))


def installs_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw install count string with its frequency and parsed value."""
    return audit.audit_installs_formats(read_listings(spark, data_dir))


def irregular_app_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find app names in the clean catalog that need normalising, with the reason."""
    return audit.find_irregular_names(read_clean_catalog(spark, data_dir))


def duplicate_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the apps that have more than one rated row by descending row count."""
    return duplicates.rank_duplicate_apps(read_listings(spark, data_dir))


def duplicate_app_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rated rows of duplicate apps, flagging those that cleaning keeps."""
    return duplicates.get_duplicate_rows(read_listings(spark, data_dir))


def most_repeated_app_rows(
    spark: SparkSession, data_dir: str, app: str | None = None
) -> DataFrame:
    """Return the rated rows of one app, by default the one with the most duplicates."""
    return duplicates.rows_of_app(read_listings(spark, data_dir), app)


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting values among an app's duplicate rows, to show what deduplication drops."""
    return duplicates.find_duplicate_conflicts(read_listings(spark, data_dir))


def app_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates that cleaning misses: names differing in case, whitespace or Unicode form."""
    return duplicates.find_name_variants(read_clean_catalog(spark, data_dir))
