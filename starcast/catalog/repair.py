"""Repair of listings whose missing category shifted the remaining values one column left."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.catalog.cleaning import filter_rated_listings
from starcast.operators.joins import Lookup, join_lookups, filter_by_lookup
from starcast.schema import LISTING_COLUMNS
from starcast.sources.scratch import spool

_MAX_REVIEW_COUNT = 10**15
_PLAIN_DECIMAL_PATTERN = r"^[0-9]+(?:\.[0-9]+)?\z"


def is_shifted() -> Column:
    """Check whether a row has its app type in ``installs`` and a null last column."""
    installs = F.col("installs")
    return (
        installs.isNotNull() & installs.isin("Free", "Paid") & F.isnull("android_ver")
    )


def repair_shifted_rows(listings: DataFrame) -> DataFrame:
    """Return all listings, with shifted rows realigned and their category set to null."""
    reviews = F.col("rating")
    is_valid_count = reviews.between(0, _MAX_REVIEW_COUNT) & (
        reviews == F.rint(reviews)
    )
    string_columns = LISTING_COLUMNS[LISTING_COLUMNS.index("reviews") :]
    repaired_values = {
        "category": F.lit(None),
        "rating": F.when(
            F.col("category").rlike(_PLAIN_DECIMAL_PATTERN),
            F.col("category").cast("double"),
        ),
        "reviews": F.when(is_valid_count, reviews.cast("bigint").cast("string")),
        **{
            name: F.col(source_name)
            for source_name, name in zip(string_columns, string_columns[1:])
        },
    }
    return listings.withColumns(
        {
            name: F.when(is_shifted(), value).otherwise(F.col(name))
            for name, value in repaired_values.items()
        }
    )


def get_repair_outcomes(listings: DataFrame) -> DataFrame:
    """Return the repaired rows, each with its ``outcome`` when the repaired catalog is cleaned.

    A retained row is marked ``replaces`` if it supersedes a later row of the same app, or
    ``regained`` if the app had no valid row before. All other rows are marked ``dropped``.
    """
    repaired = spool(repair_shifted_rows(listings.where(is_shifted())))
    affected_apps = Lookup.of(
        filter_rated_listings(repaired).select("app").distinct(), ["app"]
    )
    valid_rows = filter_rated_listings(listings).selectExpr(
        "app", "row_id", "true AS was_fit"
    )
    if affected_apps.fits_broadcast():
        valid_rows = filter_by_lookup(valid_rows, affected_apps, "semi")
    candidates = (
        filter_rated_listings(repaired)
        .selectExpr("app", "row_id", "false AS was_fit")
        .union(valid_rows)
    )
    app_outcomes = candidates.groupBy("app").agg(
        F.min("row_id").alias("row_id"),
        F.min_by("was_fit", "row_id").alias("unchanged"),
        F.expr("if(any(was_fit), 'replaces', 'regained') AS outcome"),
    )
    outcome_lookup = Lookup.of(
        app_outcomes.where("NOT unchanged").select("row_id", "outcome"), ["row_id"]
    )
    return join_lookups(repaired, outcome_lookup).fillna("dropped", ["outcome"])
