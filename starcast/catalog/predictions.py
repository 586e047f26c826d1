"""Models fitted on the full catalog, and views of a scored catalog."""

from collections.abc import Mapping
from itertools import accumulate
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.text import words
from starcast.models.additive import DEFAULT_PENALTY, AdditiveModel, fit
from starcast.operators.cells import aggregate_to_cells
from starcast.operators.ordering import number_rows, top_per_group, top_rows
from starcast.operators.similarity import most_similar
from starcast.schema import FACTORS, TARGET
from starcast.sources.scratch import checkpoint

DEFAULT_PENALTIES = MappingProxyType(dict.fromkeys(FACTORS, DEFAULT_PENALTY))

SNAPSHOT_ROWS = 20
MAX_RECOMMENDATIONS = 10
MAX_SIMILAR_APPS = 5

# Round predictions before ranking so that floating-point summation order does not break ties.
RANKING_DECIMALS = 6


def fit_catalog_model(
    catalog: DataFrame,
    target: str = TARGET,
    penalties: Mapping[str, float] = DEFAULT_PENALTIES,
) -> AdditiveModel:
    """Fit the additive model on all rows, with no split. ``penalties`` lists factors in order."""
    return fit(
        checkpoint(aggregate_to_cells(catalog, list(penalties), target)), penalties
    )


def compute_interaction_effects(
    catalog: DataFrame, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Compute the additive model's regularised mean residual for each factor combination."""
    cells = checkpoint(aggregate_to_cells(catalog, FACTORS, TARGET))
    predicted = fit(cells, dict.fromkeys(FACTORS, penalty)).predict(cells)
    effect = F.expr("n * (mean - pred)") / (F.col("n") + penalty)
    return predicted.select(*FACTORS, "n", effect.alias("effect"))


def summary_by_category(scored: DataFrame) -> DataFrame:
    """Return each category's scored app count, mean rating and mean prediction, largest first."""
    category_stats = (
        scored.where("pred IS NOT NULL")
        .groupBy("category")
        .agg(
            F.count("*").alias("n"),
            F.avg(TARGET).alias("avg_ratings"),
            F.avg("pred").alias("pred_ratings"),
        )
    )
    return number_rows(
        category_stats, [F.desc("n"), F.asc_nulls_last("category")], "place"
    )


def snapshot(scored: DataFrame, limit: int = SNAPSHOT_ROWS) -> DataFrame:
    """Return the first ``limit`` scored apps in category order."""
    sort_keys = [F.asc_nulls_last("category"), "row_id"]
    first_rows = top_rows(scored.where("pred IS NOT NULL"), sort_keys, limit)
    return first_rows.select(
        "place", "app", "rating", "category", "app_type", "genres", "pred"
    )


def in_snapshot_categories(summary: DataFrame, limit: int = SNAPSHOT_ROWS) -> Column:
    """Build a predicate for the categories a snapshot needs, given :func:`summary_by_category`."""
    first_categories = (
        summary.where("category IS NOT NULL").orderBy("category").take(limit)
    )
    for row, cumulative_count in zip(
        first_categories, accumulate(row.n for row in first_categories)
    ):
        if cumulative_count >= limit:
            return F.col("category") <= row.category
    return F.lit(True)


def recommend_apps(scored: DataFrame, limit: int = MAX_RECOMMENDATIONS) -> DataFrame:
    """Return the top apps by prediction in each category, breaking ties by lowest ``row_id``."""
    top_apps = top_per_group(scored, ["category"], _order_by_prediction_desc(), limit)
    return top_apps.select("category", "place", "row_id", "app", "rating", "pred")


def find_similar_apps(scored: DataFrame, limit: int = MAX_SIMILAR_APPS) -> DataFrame:
    """Return each app's most similar apps by fraction of shared genre words, with their ``pred``.

    Ties are broken by highest prediction, then by lowest ``row_id``. Apps that share no word with
    any other app are omitted.
    """
    genre_words = F.array_distinct(
        F.filter(words(F.col("genres")), lambda word: word != "")
    )
    apps = scored.select("row_id", "app", "genres", "pred")
    return most_similar(
        apps, genre_words, "row_id", _order_by_prediction_desc(), limit
    ).selectExpr(
        "row_id",
        "place",
        "app",
        "similar_row_id",
        "similar_app",
        "similarity",
        "similar_pred pred",
    )


def _order_by_prediction_desc() -> list[Column]:
    return [F.round("pred", RANKING_DECIMALS).desc(), F.asc("row_id")]
