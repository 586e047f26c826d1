"""Tables, chart data and summary metrics for the rating report."""

from collections.abc import Callable, Mapping
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.catalog import audit, charts, duplicates, predictions, profile
from starcast.catalog.assessment import leaderboard
from starcast.catalog.study import (
    DEFAULT_SETTINGS,
    StudySettings,
    CheckpointedStudy,
    Study,
    filter_holdout,
    filter_train,
)
from starcast.functions.labels import unpivot_columns
from starcast.models.evaluation import calibration, stage_errors
from starcast.operators.cells import row_count
from starcast.schema import TARGET, require_listing_columns
from starcast.session import locked_cached_property, run_concurrently, small_table
from starcast.sources.folders import fingerprint
from starcast.sources.scratch import spool
from starcast.sources.table import Output

TableBuilders = Mapping[str, Callable[[], DataFrame]]

_FIGURES_SCHEMA = """
    raw_rows bigint, duplicated_apps bigint, clean_rows bigint, genre_words bigint,
    mu double, lam_category double, lam_installs double, lam_genres double,
    naive_rmse double, plain_rmse double, final_rmse double
"""


def figures(listings: DataFrame, repeated_apps: DataFrame, study: Study) -> DataFrame:
    """Return one row of summary metrics: catalog counts, model parameters and RMSEs."""

    def compute_model_metrics() -> tuple[float | None, ...]:
        plain_model, tuning = study.fit_models()
        errors = stage_errors(plain_model, filter_holdout(study.cells))[()]
        final_rmse = tuning.sweeps[-1].best().rmse
        return (
            plain_model.mu,
            *tuning.model.penalties.values(),
            errors[0],
            errors[-1],
            final_rmse,
        )

    jobs = [
        compute_model_metrics,
        listings.count,
        repeated_apps.count,
        lambda: study.cells.agg(row_count()).first()[0],
        lambda: profile.build_genre_vocabulary(study.cells).count(),
    ]
    model_metrics, *counts = run_concurrently(study.spark, jobs)
    return small_table(study.spark, [(*counts, *model_metrics)], _FIGURES_SCHEMA)


def build_report(
    spark: SparkSession,
    listings_path: str,
    output_dir: str,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write all report tables and return ``(table_name, n_rows)``, counted from the output.

    ``listings_path`` is any Parquet table of raw listings, such as the output of the load step.
    All tables derive from the same stored clean catalog, split and model. A rerun rebuilds only
    outputs that are incomplete or affected by a change to the input files or the settings.
    """
    listings = require_listing_columns(spark.read.parquet(listings_path))
    output = Output(spark, output_dir)
    source_fingerprint = fingerprint(spark, listings_path)
    return publish_report(
        listings, CheckpointedStudy(listings, source_fingerprint, output, settings)
    )


def publish_report(listings: DataFrame, study: CheckpointedStudy) -> DataFrame:
    """Write the report tables to the study's output folder, running stages only as needed."""
    output, spark = study.output, study.spark

    def publish_tables(builders: TableBuilders, label: str) -> dict[str, DataFrame]:
        jobs = [
            partial(output.table(name).refresh, label, builders[name])
            for name in builders
        ]
        return dict(zip(builders, run_concurrently(spark, jobs)))

    def publish_count_tables() -> dict[str, DataFrame]:
        count_builders = {"value_counts": partial(profile.frequencies, listings)}
        tables = publish_tables(count_builders, study.input_label)
        app_counts = profile.get_app_row_counts(tables["value_counts"])
        derived_builders = {
            "top_frequencies": partial(profile.most_frequent, tables["value_counts"]),
            "most_repeated_app_rows": partial(
                duplicates.rows_of_app, listings, counts=app_counts
            ),
        }
        metric_builders = {
            "report_figures": partial(
                figures, listings, app_counts.where("n > 1"), study
            )
        }
        return (
            tables
            | publish_tables(derived_builders, study.input_label)
            | publish_tables(metric_builders, study.model_label)
        )

    publish_jobs = [
        partial(publish_tables, _model_table_builders(study), study.model_label),
        partial(publish_tables, _split_table_builders(study), study.split_label),
        partial(
            publish_tables,
            _catalog_table_builders(listings, study.catalog),
            study.input_label,
        ),
        publish_count_tables,
    ]
    return _row_counts(spark, reduce(or_, run_concurrently(spark, publish_jobs)))


def build_overview(row_counts: DataFrame, output: Output) -> DataFrame:
    """Return ``(kind, item, amount)`` with each ``table`` row count and each ``figure`` value."""
    metrics = output.table("report_figures").read()
    metric_columns = {name: F.col(name).cast("double") for name in metrics.columns}
    table_counts = row_counts.selectExpr(
        "'table' AS kind", "table_name AS item", "double(n_rows) amount"
    )
    return table_counts.union(
        metrics.select(
            F.lit("figure"), unpivot_columns(metric_columns, "item", "amount")
        )
    )


def _catalog_table_builders(listings: DataFrame, catalog: DataFrame) -> TableBuilders:
    return {
        "install_tier_trend": partial(charts.apps_per_tier_trend, catalog),
        "reviews_installs_trend": partial(charts.installs_by_reviews_trend, catalog),
        "catalog_audit": partial(audit.defect_counts, listings),
        "schema_profile": partial(audit.structure_by_stage, listings, catalog),
        "suspect_rows": partial(audit.suspects, listings),
        "non_numeric_review_rows": partial(audit.non_numeric_reviews, listings),
        "distinct_summary": partial(profile.distinct_totals, catalog),
        "genre_word_counts": partial(profile.genre_word_frequencies, listings, catalog),
        "rating_distribution": partial(charts.apps_per_rating, catalog),
        "category_install_range": partial(charts.install_ranges, catalog),
    }


def _split_table_builders(study: Study) -> TableBuilders:
    return {
        "group_size_histogram": lambda: charts.build_group_size_histogram(
            filter_train(study.cells)
        ),
        "category_effect_histogram": lambda: charts.category_effects(
            filter_train(study.cells)
        ),
        "most_reviewed_apps": lambda: profile.get_top_apps_by_reviews(
            filter_train(study.rows), most=True
        ),
        "least_reviewed_apps": lambda: profile.get_top_apps_by_reviews(
            filter_train(study.rows), most=False
        ),
    }


def _model_table_builders(study: Study) -> TableBuilders:
    scores = _Scores(study)
    return {
        "penalty_curves": lambda: study.tuning.curves(study.spark),
        "model_leaderboard": partial(leaderboard, study),
        "calibration_by_category": lambda: calibration(
            scores.of_holdout, "category", TARGET
        ),
        "calibration_by_app": lambda: calibration(scores.of_holdout, "app", TARGET),
        "prediction_summary": lambda: scores.summary,
        "prediction_snapshot": scores.snapshot,
    }


class _Scores:
    """The published model's predictions, from one pass over the holdout and one over the catalog.

    The snapshot uses the summary to rescore only the categories that it needs.
    """

    def __init__(self, study: Study) -> None:
        self._study = study

    @locked_cached_property
    def of_holdout(self) -> DataFrame:
        scored = self._predict(filter_holdout(self._study.rows))
        return spool(scored.select("app", "category", TARGET, "pred"))

    @locked_cached_property
    def summary(self) -> DataFrame:
        return predictions.summary_by_category(self._predict(self._study.catalog))

    def snapshot(self) -> DataFrame:
        candidates = self._study.catalog.where(
            predictions.in_snapshot_categories(self.summary)
        )
        return predictions.snapshot(self._predict(candidates))

    def _predict(self, df: DataFrame) -> DataFrame:
        return self._study.published_model.predict(df)


def _row_counts(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    zero_counts = small_table(
        spark, [(name, 0) for name in tables], "table_name string, n int"
    )
    tagged_dfs = (df.select(F.lit(name), F.lit(1)) for name, df in tables.items())
    combined = reduce(DataFrame.union, tagged_dfs, zero_counts)
    return combined.groupBy("table_name").agg(F.sum("n").alias("n_rows"))
