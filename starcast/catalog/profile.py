"""Catalog profiling: frequencies, distinct counts, genre words, quartiles and review ranks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.catalog.cleaning import filter_rated_listings
from starcast.catalog.rules import is_rated
from starcast.functions.text import words
from starcast.operators.counting import count_distinct_values
from starcast.operators.joins import Lookup, join_lookups
from starcast.operators.ordering import number_rows, top_per_group, top_rows
from starcast.operators.sampling import QUANTILE_ACCURACY, QUARTILES

# Columns to compute frequencies for, before and after corrupt and unrated rows are dropped.
RAW_FREQUENCY_COLUMNS = ("app_size", "app_type")
RATED_FREQUENCY_COLUMNS = (
    "app_type",
    "installs",
    "price",
    "content_rating",
    "genres",
    "app",
)
RATED_RANK_COLUMNS = ("price", "genres", "app")

# Columns in the distinct count summary, mapped to their display labels.
DISTINCT_LABELS = {
    "app": "Distinct App",
    "category": "Distinct Category",
    "content_rating": "Distinct Content Rating",
    "android_ver": "Distinct Android Version",
    "genres": "Distinct Genres",
}

MEASURES = ("rating", "reviews", "installs")
REVIEW_LIST_COLUMNS = ("row_id", "app", "category", *MEASURES, "app_type", "genres")

TOP_VALUES = 20
TOP_APPS = 10

# A genre word is popular if it occurs more often than this in the clean catalog.
POPULARITY_THRESHOLD = 250


def frequencies(
    listings: DataFrame, rated_columns: Sequence[str] = RATED_FREQUENCY_COLUMNS
) -> DataFrame:
    """Count values in the raw and rated listings, as ``(stage, column_name, value_text, n)``."""
    stage_columns = [
        *(("raw", name) for name in RAW_FREQUENCY_COLUMNS),
        *(("rated", column) for column in rated_columns),
    ]
    entries = [
        F.expr(
            f"struct('{stage}' AS stage, '{name}' AS column_name, string({name}) AS value_text)"
        )
        for stage, name in stage_columns
    ]
    row_entries = F.when(is_rated(), F.array(*entries)).otherwise(
        F.array(*entries[: len(RAW_FREQUENCY_COLUMNS)])
    )
    exploded = listings.select(F.inline(row_entries))
    return exploded.groupBy(*exploded.columns).agg(F.count("*").alias("n"))


def most_frequent(counts: DataFrame, limit: int = TOP_VALUES) -> DataFrame:
    """Return selected columns' top :func:`frequencies` as ``(column_name, place, value_text, n)``."""
    selected_counts = counts.where(
        (F.col("stage") == "raw") | F.col("column_name").isin(*RATED_RANK_COLUMNS)
    )
    sort_keys = [F.desc("n"), F.asc_nulls_last("value_text")]
    top_values = top_per_group(selected_counts, ["column_name"], sort_keys, limit)
    return top_values.select("column_name", "place", "value_text", "n")


def get_app_row_counts(counts: DataFrame) -> DataFrame:
    """Extract each app's rated row count from :func:`frequencies`, as ``(app, n)``."""
    return counts.where("column_name = 'app'").selectExpr("value_text AS app", "n")


def distinct_totals(catalog: DataFrame) -> DataFrame:
    """Return exact distinct counts for a clean catalog, as ``(label, total)``."""
    return count_distinct_values(catalog, DISTINCT_LABELS, key="app")


def explode_genre_words(catalog: DataFrame) -> DataFrame:
    """Explode genres into one row per app and word, with a 1-based ``word_no``."""
    exploded = catalog.select(
        "*", F.posexplode(words(F.col("genres"))).alias("at", "word")
    )
    return exploded.selectExpr(
        "row_id", "at + 1 AS word_no", "word", "app", "category", "rating"
    )


def genre_word_frequencies(
    listings: DataFrame, catalog: DataFrame, popular_above: int = POPULARITY_THRESHOLD
) -> DataFrame:
    """Return ``(word, n_rated, n_clean, popular)``, splitting each distinct genres value once."""
    combined = filter_rated_listings(listings).selectExpr("genres", "false AS is_clean")
    combined = combined.unionByName(catalog.selectExpr("genres", "true AS is_clean"))
    genre_counts = combined.groupBy("genres").agg(
        F.expr("count_if(NOT is_clean) AS n_rated"),
        F.expr("count_if(is_clean) AS n_clean"),
    )
    return (
        genre_counts.withColumn("word", F.explode(words(F.col("genres"))))
        .groupBy("word")
        .agg(F.sum("n_rated").alias("n_rated"), F.sum("n_clean").alias("n_clean"))
        .withColumn("popular", F.col("n_clean") > popular_above)
    )


def build_genre_vocabulary(catalog: DataFrame) -> DataFrame:
    """Return the distinct genre words."""
    distinct_genres = catalog.select("genres").distinct()
    return distinct_genres.select(
        F.explode(words(F.col("genres"))).alias("word")
    ).distinct()


def compute_quartiles_by_category(catalog: DataFrame) -> DataFrame:
    """Estimate quartiles with mergeable sketches, as ``(category, column_name, n, q1, q2, q3)``."""
    probabilities = list(map(float, QUARTILES))
    quartile_aggs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("n"),
            F.percentile_approx(
                F.col(name).cast("double"), probabilities, QUANTILE_ACCURACY
            ).alias("q"),
        )
        for name in MEASURES
    ]
    return (
        catalog.groupBy("category")
        .agg(F.array(*quartile_aggs).alias("measures"))
        .select("category", F.inline("measures"))
        .selectExpr(
            "category", "column_name", "n", "q[0] AS q1", "q[1] AS q2", "q[2] AS q3"
        )
    )


def get_top_apps_by_reviews(
    catalog: DataFrame, most: bool, limit: int = TOP_APPS
) -> DataFrame:
    """Return the apps with the most reviews, or the fewest if ``most`` is false."""
    return top_rows(
        catalog.select(*REVIEW_LIST_COLUMNS), _order_by_reviews(most), limit
    )


def rank_by_reviews(catalog: DataFrame) -> DataFrame:
    """Rank every app by review count in both directions, as ``place_desc`` and ``place_asc``."""
    apps = catalog.select("row_id", "app", "reviews")
    ranked_desc = number_rows(apps, _order_by_reviews(most=True), "place_desc")

    # Derive the ascending rank by reversal, preserving the order within ties and keeping nulls last.
    tie_groups = ranked_desc.groupBy("reviews").agg(
        F.expr("min(place_desc) + max(place_desc) AS ends")
    )
    non_null_count = ranked_desc.where("reviews IS NOT NULL").count()
    rank_asc = F.expr(
        f"place_desc + if(reviews IS NULL, 0, {non_null_count}L + 1 - ends) AS place_asc"
    )
    return join_lookups(ranked_desc, Lookup.of(tie_groups, ["reviews"])).select(
        *ranked_desc.columns, rank_asc
    )


def _order_by_reviews(most: bool) -> list[Column]:
    direction = F.desc_nulls_last if most else F.asc_nulls_last
    return [direction("reviews"), F.asc("row_id")]
