"""Aggregations that reduce the catalog to small datasets for plotting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.catalog.rules import MAX_RATING
from starcast.models.additive import fit
from starcast.operators.cells import pool_cells
from starcast.operators.histogram import histogram
from starcast.operators.local_regression import local_regression
from starcast.operators.spline import penalised_spline

GROUP_SIZE_BINS = 30
EFFECT_BINS = 10

# An install tier is plotted if it has more apps than this.
COMMON_TIER_THRESHOLD = 100


def apps_per_rating(catalog: DataFrame) -> DataFrame:
    """Return app counts as ``(rating, n)`` for ratings up to ``MAX_RATING``."""
    valid = catalog.where(F.col("rating") <= MAX_RATING)
    return valid.groupBy("rating").agg(F.count("*").alias("n"))


def install_ranges(catalog: DataFrame) -> DataFrame:
    """Return ``(category, n, min_installs, max_installs)`` for each category."""
    return catalog.groupBy("category").agg(
        F.count("*").alias("n"),
        F.min("installs").alias("min_installs"),
        F.max("installs").alias("max_installs"),
    )


def build_group_size_histogram(
    cells: DataFrame, bins: int = GROUP_SIZE_BINS
) -> DataFrame:
    """Build histograms of log10 group size for category and genres, labelled by ``factor``."""

    def build_factor_histogram(factor: str) -> DataFrame:
        bin_counts = histogram(pool_cells(cells, [factor]), F.log10("n"), bins)
        return bin_counts.select(F.lit(factor).alias("factor"), "*")

    return build_factor_histogram("category").unionByName(
        build_factor_histogram("genres")
    )


def category_effects(cells: DataFrame, bins: int = EFFECT_BINS) -> DataFrame:
    """Build a histogram of category effects (category mean rating minus overall mean)."""
    return histogram(fit(cells, {"category": 0.0}).effects(), F.col("effect"), bins)


def apps_per_tier_trend(
    catalog: DataFrame, common_above: int = COMMON_TIER_THRESHOLD
) -> DataFrame:
    """Fit a local regression of app count on installs for tiers with over ``common_above`` apps."""
    tiers = catalog.groupBy("installs").agg(F.count("*").alias("apps"))
    return local_regression(
        tiers.where(F.col("apps") > common_above), "installs", "apps"
    )


def installs_by_reviews_trend(catalog: DataFrame) -> DataFrame:
    """Fit a local regression of installs on reviews over all apps."""
    return local_regression(catalog, "reviews", "installs")


def fit_installs_by_reviews_spline(catalog: DataFrame) -> DataFrame:
    """Fit a penalised spline of installs on reviews over all apps, with data-driven smoothing."""
    return penalised_spline(catalog, "reviews", "installs")
