"""Jobs that compute chart data and assemble the report."""

from pyspark.sql import DataFrame, SparkSession

from starcast.catalog import charts, duplicates, report
from starcast.catalog.study import DEFAULT_SETTINGS, StudySettings, Study, filter_train
from starcast.plans.common import open_study, read_clean_catalog
from starcast.sources.inputs import listings_path, read_listings
from starcast.sources.table import Output


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clean apps for each valid rating."""
    return charts.apps_per_rating(read_clean_catalog(spark, data_dir))


def category_install_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range of install counts per category."""
    return charts.install_ranges(read_clean_catalog(spark, data_dir))


def group_size_histogram(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Bin categories and genres by their app count in the training set, on a logarithmic scale."""
    return charts.build_group_size_histogram(
        filter_train(open_study(spark, data_dir, settings).cells)
    )


def category_effect_histogram(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Bin categories by their unpenalised effect on ratings in the training set."""
    return charts.category_effects(
        filter_train(open_study(spark, data_dir, settings).cells)
    )


def install_tier_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the number of apps per common install tier, with a confidence band."""
    return charts.apps_per_tier_trend(read_clean_catalog(spark, data_dir))


def reviews_installs_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a local regression of installs on reviews, with a confidence band."""
    return charts.installs_by_reviews_trend(read_clean_catalog(spark, data_dir))


def reviews_installs_spline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a spline of installs on reviews, with a tuned smoothing parameter and confidence band."""
    return charts.fit_installs_by_reviews_spline(read_clean_catalog(spark, data_dir))


def report_figures(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the report's summary metrics in a single run so that they are consistent."""
    listings = read_listings(spark, data_dir)
    study = Study.of_listings(listings, settings=settings)
    return report.figures(listings, duplicates.find_duplicate_apps(listings), study)


def report_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the report's tables and chart data, reusing completed outputs from earlier runs."""
    output = Output(spark, output_dir)
    return report.build_report(
        spark, listings_path(spark, data_dir), output.path, settings
    )
