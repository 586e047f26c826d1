"""Challenger models that use extra features to measure the signal the three-factor model misses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.catalog.study import Study, filter_holdout, filter_train
from starcast.models.additive import AdditiveModel
from starcast.models.forest import ResidualForest, fit_residual_forest
from starcast.models.linear import fit_linear
from starcast.operators.counting import hash_bucket
from starcast.schema import FACTORS, TARGET
from starcast.sources.table import Output

# Clean catalog columns that each challenger reads in addition to the three factors.
LINEAR_COLUMNS = ("reviews", "app_type", "content_rating", "android_ver")
FOREST_COLUMNS = (*LINEAR_COLUMNS, "app_size", "price", "last_updated")

# Bucket review counts on a log2 scale; all other linear inputs are already categorical.
LINEAR_ENCODINGS = {"reviews": "floor(log2(reviews + 1D))"}

_STRING_HASH_BUCKETS = 65_536


def run_linear_challenger(study: Study, output: Output) -> DataFrame:
    """Fit a ridge regression on train, save the model and its weights, and score the holdout."""
    encoded = filter_train(study.rows).withColumns(
        {k: F.expr(sql) for k, sql in LINEAR_ENCODINGS.items()}
    )
    model_table = output.table("linear_model")
    fit_linear(encoded, TARGET, [*FACTORS, *LINEAR_COLUMNS]).encoded(
        LINEAR_ENCODINGS
    ).save(model_table)
    model = AdditiveModel.load(model_table)
    output.table("linear_weights").replace(model.effects())
    return model.predict(filter_holdout(study.rows), unknown=0.0).select(
        "row_id", TARGET, "pred"
    )


def run_forest_challenger(study: Study, output: Output) -> DataFrame:
    """Fit a forest on the additive model's training residuals, save it, and score the holdout."""
    features = build_numeric_features()
    df = study.rows.withColumns(features)
    seed = study.settings.seed
    fit_residual_forest(
        filter_train(df), TARGET, FACTORS, list(features), seed=seed
    ).save(output)
    return (
        ResidualForest.load(output)
        .predict(filter_holdout(df))
        .select("row_id", TARGET, "pred")
    )


def build_numeric_features() -> dict[str, Column]:
    """Build numeric tree features from a clean listing. Unparseable values become null."""
    log_reviews = F.log1p("reviews")
    log_installs = F.log1p("installs")
    mb_per_unit = F.when(F.col("app_size").endswith("k"), 1 / 1024).otherwise(1.0)
    return {
        "log_reviews": log_reviews,
        "log_installs": log_installs,
        "log_reviews_per_install": log_reviews - log_installs,
        "megabytes": _extract_first_number("app_size") * mb_per_unit,
        "dollars": _extract_first_number("price"),
        "release_day": F.unix_date(F.col("last_updated").try_cast("date")),
        "lowest_android": _extract_first_number("android_ver"),
        # These columns have low cardinality, so a tree can separate arbitrary hash codes.
        "type_code": hash_bucket(["app_type"], _STRING_HASH_BUCKETS),
        "audience_code": hash_bucket(["content_rating"], _STRING_HASH_BUCKETS),
    }


def _extract_first_number(column: str) -> Column:
    return F.regexp_extract(column, r"[0-9]+(?:\.[0-9]+)?", 0).try_cast("double")
