"""Tests for jobs that read tables written by upstream jobs."""

import logging
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starcast.catalog import chain
from starcast.catalog.study import DEFAULT_SETTINGS
from starcast.operators.joins import BROADCAST_LIMIT_SETTING
from starcast.plans.common import read_clean_catalog
from starcast.plans.preparing import (
    catalog_clean,
    shifted_row_repair,
    train_holdout_split,
)
from starcast.plans.scoring import catalog_score
from starcast.plans.updating import chained_reanalysis
from starcast.schema import SchemaError
from starcast.sources.inputs import read_listings
from tests.odd_tables import make_listing, write_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    simulate_interrupted_write,
    get_physical_plan,
    find_tables_written_since,
    session_settings,
    fetch_sql_records,
    list_data_files,
)


@pytest.mark.job(chained_reanalysis, "odd")
def test_external_reader_sees_only_latest_rows_after_rerun(run):
    def count_rows(name):
        return pq.read_table(f"{run.output.path}/{name}").num_rows

    assert count_rows("raw_catalog") == len(
        fetch_sql_records("catalog_append", run.data_dir)
    )
    assert count_rows("clean_catalog") == count_rows("scored_catalog") == len(run.rows)
    assert (
        count_rows("train") + count_rows("holdout")
        == len(run.rows)
        > count_rows("earlier_predictions")
    )


def test_rejects_schema_mismatch_and_partially_written_table(spark, odd_data, output):
    raw_table = output.table("raw_catalog")
    raw_table.replace(
        read_listings(spark, odd_data).withColumn("rating", F.lit("4")).drop("price")
    )
    with pytest.raises(
        SchemaError, match="rating is string, not double; price is missing"
    ):
        chain.clean(spark, output.path, output.path)
    simulate_interrupted_write(raw_table)
    with pytest.raises(FileNotFoundError):
        chain.clean(spark, output.path, output.path)


@pytest.mark.parametrize(
    ("job", "tables"),
    [(catalog_score, {"scored_catalog"}), (train_holdout_split, {"train", "holdout"})],
)
def test_job_reading_stored_clean_table_writes_only_its_outputs(
    spark, odd_data, output, tmp_path, caplog, job, tables
):
    clean_dir = str(tmp_path / "cleaned")
    catalog_clean(spark, odd_data, clean_dir)
    with caplog.at_level(logging.INFO, "starcast.sources.table"):
        assert_matches_sql(job(spark, clean_dir, output.path), job.__name__, odd_data)
    assert find_tables_written_since(set(), output) == tables
    logged_writes = [
        record.args for record in caplog.records if output.path in record.getMessage()
    ]
    logged_sizes = {Path(path).name: size for size, path in logged_writes}
    assert logged_sizes.keys() == tables
    for name, size in logged_sizes.items():
        assert size >= sum(
            file.stat().st_size for file in Path(output.path, name).glob("part-*")
        )


def test_jobs_sharing_output_dir_clean_catalog_once(spark, odd_data, output):
    catalog_clean(spark, odd_data, output.path)
    files_before = list_data_files(output)
    train_holdout_split(spark, odd_data, output.path)
    assert find_tables_written_since(files_before, output) == {"train", "holdout"}


def test_stale_clean_table_is_ignored_after_listings_change(spark, odd_data, output):
    raw_table = output.table("raw_catalog")
    raw_table.replace(read_listings(spark, odd_data))
    stored_df = chain.clean(spark, output.path, output.path)
    assert set(read_clean_catalog(spark, output.path).inputFiles()) == set(
        stored_df.inputFiles()
    )
    raw_table.replace(raw_table.read().where("app = 'Promoted'"))
    assert_same_rows(
        read_clean_catalog(spark, output.path).select("app"), [("Promoted",)]
    )


def test_shifted_rows_are_repaired_and_accepted_by_cleaning(spark, tmp_path, output):
    # Synthetic rows whose values are shifted one column to the left.
    def make_shifted_row(row_id, app, rating, reviews):
        values = (
            rating,
            reviews,
            "2M",
            "100+",
            "Free",
            "0",
            "All",
            "Tools",
            "2024",
            "1",
            "5",
            None,
        )
        return dict(zip(make_listing(app), (app, *values), strict=True), row_id=row_id)

    rows = [
        make_shifted_row(1, "Lost", "4.5", 35.0),
        make_shifted_row(2, "Lost", "4", 1e15),
        make_shifted_row(3, None, "3.0", 2.5),
        make_listing(None, row_id=4),
        make_listing("Kept", row_id=5),
        make_shifted_row(6, "Kept", "1.0", -1.0),
        make_shifted_row(7, "Unrated", ".5", 1e300),
        make_listing("Not shifted", row_id=8, installs="Free"),
    ]
    data_dir = write_tables(tmp_path / "data", app_listings=rows)
    shifted_row_repair(spark, data_dir, output.path)
    common_values = ("2M", "100+", "Free", "0", "All", "Tools", "2024", "1", "5")
    expected = [
        (1, "Lost", None, 4.5, "35", *common_values, "regained"),
        (2, "Lost", None, 4.0, str(10**15), *common_values, "dropped"),
        (3, None, None, 3.0, None, *common_values, "replaces"),
        (6, "Kept", None, 1.0, None, *common_values, "dropped"),
        (7, "Unrated", None, None, None, *common_values, "dropped"),
    ]
    assert_same_rows(shifted_row_repair(spark, data_dir, output.path), expected)
    clean_df = chain.clean(spark, f"{output.path}/repaired", output.path)
    assert_same_rows(clean_df.select("row_id"), [(1,), (3,), (5,)])


def test_large_holdout_is_labeled_without_shuffling_predictions(
    spark, input_table, output
):
    rows = [make_listing(f"App {n}", row_id=n, rating=1.0 + n % 4) for n in range(4000)]
    output.table("raw_catalog").replace(input_table("app_listings", rows))
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "10000"}):
        scored_df = chain._run_all_jobs(output, DEFAULT_SETTINGS)
    holdout_ids = output.table("holdout").read().select("row_id").collect()
    assert len(holdout_ids) == 400
    assert_same_rows(
        scored_df.where("split_name = 'holdout'").select("row_id"), holdout_ids
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(scored_df)
