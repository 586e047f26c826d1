"""Clean raw listings into a catalog with one rated row per app and numeric counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.catalog.rules import drop_reasons, has_rating, is_corrupt, is_rated
from starcast.functions.labels import first_matching_label
from starcast.functions.numbers import to_install_count, to_whole_number
from starcast.operators.joins import Lookup, join_lookups
from starcast.operators.ordering import keep_first
from starcast.schema import LISTING_COLUMNS, require_listing_columns


def drop_corrupt_listings(listings: DataFrame) -> DataFrame:
    """Return the listings that are not corrupt."""
    return listings.where(~is_corrupt())


def filter_rated_listings(listings: DataFrame) -> DataFrame:
    """Return the listings that are not corrupt and have a rating."""
    return listings.where(is_rated())


def with_numeric_counts(listings: DataFrame) -> DataFrame:
    """Parse ``reviews`` and ``installs`` as numbers. Unparseable values become null."""
    return listings.withColumns(
        {
            "reviews": to_whole_number(F.col("reviews")),
            "installs": to_install_count(F.col("installs")),
        }
    )


def clean(listings: DataFrame) -> DataFrame:
    """Deduplicate to the first rated row per app and parse its counts.

    App names are matched exactly, and all null names are treated as one app.
    """
    candidates = filter_rated_listings(require_listing_columns(listings)).select(
        "row_id", *LISTING_COLUMNS
    )
    return with_numeric_counts(keep_first(candidates, ["app"], ["row_id"]))


def get_unrated_apps(listings: DataFrame) -> DataFrame:
    """Drop corrupt rows and return the first row of each app with no rating, with numeric counts."""
    # Rated rows sort first, so the filter below excludes any app that has one.
    first_rows = keep_first(
        drop_corrupt_listings(listings), ["app"], [has_rating().desc(), "row_id"]
    )
    return with_numeric_counts(first_rows.where(~has_rating()))


def rejected(listings: DataFrame) -> DataFrame:
    """Return the rows that :func:`clean` drops, with the ``reason`` and the app's ``kept_row_id``."""
    app_stats = listings.groupBy("app").agg(
        F.min(F.when(is_rated(), F.col("row_id"))).alias("kept_row_id"),
        F.count("*").alias("n"),
    )
    # Most apps have one row and need no lookup: it is either kept or has no kept row to reference.
    duplicate_apps = app_stats.where("n > 1 AND kept_row_id IS NOT NULL").drop("n")
    reason = first_matching_label(
        {**drop_reasons(), "duplicate": F.expr("row_id > kept_row_id")}
    )
    return (
        join_lookups(listings, Lookup.of(duplicate_apps, ["app"]))
        .select(*listings.columns, reason.alias("reason"), "kept_row_id")
        .where("reason IS NOT NULL")
    )


def compute_cleaning_funnel(listings: DataFrame) -> DataFrame:
    """Count the rows remaining after each cleaning step, by category."""
    raw_flags = listings.select(
        "category",
        F.lit(True).alias("raw"),
        (~is_corrupt()).alias("checked"),
        is_rated().alias("rated"),
    )
    clean_flags = clean(listings).select("category", F.lit(True).alias("clean"))
    counts = [
        F.count_if(step).alias(f"n_{step}")
        for step in ("raw", "checked", "rated", "clean")
    ]
    return (
        raw_flags.unionByName(clean_flags, allowMissingColumns=True)
        .groupBy("category")
        .agg(*counts)
    )
