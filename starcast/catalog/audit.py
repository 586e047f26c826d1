"""Data quality reports that count and list catalog defects before any rows are dropped."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.catalog.rules import corruption_checks, quality_checks, is_corrupt
from starcast.functions.labels import all_matching_labels, first_matching_label
from starcast.functions.numbers import to_install_count
from starcast.operators.counting import metric_rows
from starcast.operators.structure import describe_columns
from starcast.schema import LISTING_COLUMNS, require_listing_columns
from starcast.session import run_concurrently


def defect_counts(listings: DataFrame) -> DataFrame:
    """Return ``(check_name, total)`` with row and column counts and failures per quality check."""
    require_listing_columns(listings)
    metrics = {
        "rows": F.count("*"),
        "columns": F.lit(len(listings.drop("row_id").columns)),
        **{name: F.count_if(condition) for name, condition in quality_checks().items()},
    }
    return metric_rows(listings, metrics, "check_name", "total")


def non_numeric_reviews(listings: DataFrame) -> DataFrame:
    """Return the listings with a non-numeric review count."""
    return listings.where(quality_checks()["reviews_not_numeric"])


def suspects(listings: DataFrame) -> DataFrame:
    """Flag NaN ratings and corrupt values, with one row per listing and matching ``rule_name``."""
    rules = {"rating_nan": F.isnan("rating"), **corruption_checks()}
    flagged = listings.where(F.greatest(*rules.values()))
    return flagged.select(F.explode(all_matching_labels(rules)).alias("rule_name"), "*")


def audit_installs_formats(listings: DataFrame) -> DataFrame:
    """Return each distinct ``installs`` string with its row count, rejection flag and parsed value."""
    value_counts = listings.groupBy("installs").agg(F.count("*").alias("n"))
    return value_counts.select(
        F.col("installs").alias("installs_text"),
        "n",
        corruption_checks()["installs_text"].alias("rejected"),
        to_install_count(F.col("installs")).alias("installs"),
    )


def find_irregular_names(catalog: DataFrame) -> DataFrame:
    """Return ``(row_id, app, reason)`` for irregular app names.

    Flags names that are missing, have no letters, or contain extra spaces or non-ASCII characters.
    """
    name = F.col("app")
    reasons = {
        "missing": name.isNull() | (F.trim(name) == ""),
        "no_letter": ~name.rlike(r"\p{L}"),
        "spacing": name.startswith(" ") | name.endswith(" ") | name.contains("  "),
        "non_ascii": name.rlike(r"[^\x20-\x7E]"),
    }
    labelled = catalog.select(
        "row_id", "app", first_matching_label(reasons).alias("reason")
    )
    return labelled.where("reason IS NOT NULL")


def structure_by_stage(listings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Profile each column's type, length, missing values and first values at each cleaning stage."""
    describe = partial(describe_columns, columns=LISTING_COLUMNS, order="row_id")
    jobs = [
        partial(describe, listings, {"raw": F.lit(True), "checked": ~is_corrupt()}),
        partial(describe, catalog, {"clean": F.lit(True)}),
    ]
    listings_profile, catalog_profile = run_concurrently(listings.sparkSession, jobs)
    return listings_profile.unionByName(catalog_profile)
