"""Jobs that clean and sample the catalog, and split it into training and holdout sets."""

from pyspark.sql import DataFrame, SparkSession

from starcast.catalog import cleaning, repair, subsets
from starcast.catalog.study import DEFAULT_SETTINGS, StudySettings, with_split_name
from starcast.models.split import compute_split_balance
from starcast.operators.sampling import (
    approximate_quartile_strata,
    stratified_sample_conditions,
)
from starcast.plans.common import (
    open_study,
    open_full_study,
    read_clean_catalog,
    materialize_clean_catalog,
)
from starcast.schema import FACTORS, TARGET
from starcast.sources.inputs import read_listings, read_row_picks
from starcast.sources.scratch import spool
from starcast.sources.table import Output


def catalog_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the clean catalog: each app's first valid, rated row, with counts parsed as numbers."""
    return materialize_clean_catalog(data_dir, Output(spark, output_dir))


def rejected_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the rows that cleaning drops, with the reason and the row kept for the app."""
    rejected_df = cleaning.rejected(read_listings(spark, data_dir))
    return Output(spark, output_dir).table("rejected_rows").replace(rejected_df)


def shifted_row_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a raw catalog with column-shifted rows repaired, and report the recovered apps."""
    listings = read_listings(spark, data_dir)
    Output(spark, output_dir).table("repaired/raw_catalog").replace(
        repair.repair_shifted_rows(listings)
    )
    return repair.get_repair_outcomes(listings)


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each cleaning step, by category."""
    return cleaning.compute_cleaning_funnel(read_listings(spark, data_dir))


def rows_by_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the raw catalog into analyst-selected rows and the remaining rows."""
    listings = read_listings(spark, data_dir)
    row_picks = read_row_picks(spark, data_dir)
    return subsets.write_picked_rows(listings, row_picks, Output(spark, output_dir))


def stratified_sample(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reproducibly sample an exact fraction of each rating quartile of the clean catalog."""
    sample_df = open_study(spark, data_dir, settings, "app").split.sample()
    return sample_df.select("row_id", "app", TARGET, "stratum", "stratum_rows")


def approx_stratified_sample(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag an exact fraction of each approximate review count quartile as sampled."""
    apps = spool(read_clean_catalog(spark, data_dir).select("row_id", "reviews"))
    strata = approximate_quartile_strata(apps, "reviews")
    (is_sampled,) = stratified_sample_conditions(
        apps, strata, "row_id", settings.holdout_share, [settings.seed]
    )
    return apps.withColumns({"stratum": strata.number(), "drawn": is_sampled})


def train_holdout_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write a stratified train/holdout split of the clean catalog with no holdout-only levels."""
    output = Output(spark, output_dir)
    study = open_full_study(data_dir, output, settings)
    split_df = with_split_name(subsets.write_split(study, output))
    return split_df.select("row_id", "app", *FACTORS, TARGET, "split_name")


def uncovered_sample_rows(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """List sampled rows moved back to the training set because it lacks one of their levels."""
    uncovered_df = open_study(spark, data_dir, settings, "app").split.uncovered()
    return uncovered_df.drop(TARGET)


def split_balance(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare the row counts and mean ratings of the training and holdout sets per factor level."""
    return compute_split_balance(open_study(spark, data_dir, settings).cells, FACTORS)
