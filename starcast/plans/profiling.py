"""Jobs that profile the catalog data."""

from pyspark.sql import DataFrame, SparkSession

from starcast.catalog import cleaning, profile
from starcast.catalog.study import DEFAULT_SETTINGS, StudySettings, filter_train
from starcast.operators.counting import estimate_distinct_values, frequent_values
from starcast.plans.common import open_study, read_clean_catalog
from starcast.schema import LISTING_COLUMNS
from starcast.sources.inputs import read_listings

# An app is a heavy hitter if it accounts for at least one in this many catalog rows.
HEAVY_HITTER_ONE_IN = 1000


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute full frequency tables of the descriptive columns, for raw and for rated rows."""
    return profile.frequencies(read_listings(spark, data_dir))


def top_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the twenty most frequent sizes, types, prices, genres and app names."""
    counts = profile.frequencies(
        read_listings(spark, data_dir), profile.RATED_RANK_COLUMNS
    )
    return profile.most_frequent(counts)


def distinct_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct clean apps, categories, content ratings, Android versions and genres."""
    return profile.distinct_totals(read_clean_catalog(spark, data_dir))


def genre_word_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each clean app into one row per genre word."""
    return profile.explode_genre_words(read_clean_catalog(spark, data_dir))


def genre_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each genre word before and after deduplicating apps."""
    listings = read_listings(spark, data_dir)
    return profile.genre_word_frequencies(listings, cleaning.clean(listings))


def most_reviewed_apps(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the ten apps with the most reviews in the training set."""
    study = open_study(spark, data_dir, settings, *profile.REVIEW_LIST_COLUMNS)
    return profile.get_top_apps_by_reviews(filter_train(study.rows), most=True)


def least_reviewed_apps(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the ten apps with the fewest reviews in the training set."""
    study = open_study(spark, data_dir, settings, *profile.REVIEW_LIST_COLUMNS)
    return profile.get_top_apps_by_reviews(filter_train(study.rows), most=False)


def review_ranking(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank every app in the training set by review count, both ascending and descending."""
    study = open_study(spark, data_dir, settings, "app", "reviews")
    return profile.rank_by_reviews(filter_train(study.rows))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each raw column in a single pass."""
    return estimate_distinct_values(read_listings(spark, data_dir), LISTING_COLUMNS)


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of rating, reviews and installs in each category."""
    return profile.compute_quartiles_by_category(read_clean_catalog(spark, data_dir))


def approx_frequent_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter apps in the raw catalog without counting every name."""
    heavy_hitters = frequent_values(
        read_listings(spark, data_dir), "app", HEAVY_HITTER_ONE_IN
    )
    return heavy_hitters.withColumnRenamed("n", "n_estimate")
