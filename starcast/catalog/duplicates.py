"""Reports on duplicate apps in the crawl. As in cleaning, only rated rows are considered."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.catalog.cleaning import filter_rated_listings
from starcast.functions.labels import all_matching_labels
from starcast.functions.text import normalise_name
from starcast.operators.joins import Lookup, join_lookups
from starcast.operators.ordering import number_rows
from starcast.schema import LISTING_COLUMNS

_RELEASE_COLUMNS = ("last_updated", "current_ver", "android_ver")


def find_duplicate_apps(listings: DataFrame) -> DataFrame:
    """Return ``(app, n, first_row_id)`` for each app with more than one rated row."""
    return _count_rows_per_app(listings).where("n > 1")


def rank_duplicate_apps(listings: DataFrame) -> DataFrame:
    """Return ``(app, n, place)`` for duplicate apps, ranked by descending row count."""
    return number_rows(
        find_duplicate_apps(listings).select("app", "n"),
        _order_by_count_desc(),
        "place",
    )


def get_duplicate_rows(listings: DataFrame) -> DataFrame:
    """Return all rated rows of duplicate apps, with ``kept`` flagging the row cleaning retains."""
    first_row_lookup = Lookup.of(find_duplicate_apps(listings).drop("n"), ["app"])
    duplicates = join_lookups(filter_rated_listings(listings), first_row_lookup).where(
        "first_row_id IS NOT NULL"
    )
    return duplicates.withColumn("kept", F.expr("row_id = first_row_id")).drop(
        "first_row_id"
    )


def rows_of_app(
    listings: DataFrame, app: str | None = None, counts: DataFrame | None = None
) -> DataFrame:
    """Return the rated rows of ``app``, defaulting to the non-null app with the most rated rows.

    Pass precomputed ``(app, n)`` rows as ``counts`` to avoid recounting.
    """
    if app is None:
        app_counts = (
            _count_rows_per_app(listings) if counts is None else counts
        ).where("app IS NOT NULL")
        most_frequent = (
            app_counts.orderBy(*_order_by_count_desc()).select("app").first()
        )
        app = most_frequent["app"] if most_frequent else None
    return (
        filter_rated_listings(listings)
        .where(F.col("app") == app)
        .drop(*_RELEASE_COLUMNS)
    )


def find_duplicate_conflicts(listings: DataFrame) -> DataFrame:
    """Return each duplicate app's number of distinct variants and its conflicting columns."""
    variants = (
        get_duplicate_rows(listings)
        .groupBy(*LISTING_COLUMNS)
        .agg(F.count("*").alias("copies"))
    )
    conflict_checks = {
        name: F.expr(
            f"min({name}) != max({name}) OR count({name}) BETWEEN 1 AND count(*) - 1"
        )
        for name in LISTING_COLUMNS
        if name != "app"
    }
    return variants.groupBy("app").agg(
        F.sum("copies").alias("n"),
        F.count("*").alias("n_variants"),
        all_matching_labels(conflict_checks).alias("differing"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )


def find_name_variants(catalog: DataFrame) -> DataFrame:
    """Find app names with multiple spellings in a clean catalog, reporting the earliest spelling.

    Cleaning matches names exactly, so an app whose name varies in case, whitespace or Unicode form
    is kept once per spelling and may appear in both train and holdout.
    """
    name_groups = catalog.groupBy(normalise_name(F.col("app")).alias("name")).agg(
        F.min("row_id").alias("row_id"),
        F.min_by("app", "row_id").alias("app"),
        F.count("*").alias("n_spellings"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )
    return name_groups.where("n_spellings > 1").drop("name")


def _count_rows_per_app(listings: DataFrame) -> DataFrame:
    by_app = filter_rated_listings(listings).groupBy("app")
    return by_app.agg(F.count("*").alias("n"), F.min("row_id").alias("first_row_id"))


def _order_by_count_desc() -> list[Column]:
    return [F.desc("n"), F.asc_nulls_last("app")]
