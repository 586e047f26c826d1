"""Test that incremental results are unaffected by batch size, replays and interrupted writes."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starcast.catalog.maintenance import (
    CurrentCatalog,
    AppendOnlyCatalog,
    RawCatalog,
    IncrementalModel,
)
from starcast.plans.common import read_clean_catalog
from starcast.plans.updating import retraining_backtest
from starcast.schema import SchemaError
from starcast.sources.feed import split_by_arrival_time
from starcast.sources.inputs import read_listings, read_updates
from tests.odd_tables import make_listing, update, write_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    simulate_interrupted_write,
)


@pytest.fixture(scope="module")
def halves(spark, odd_data):
    return split_by_arrival_time(read_updates(spark, odd_data), 2)


@pytest.fixture(scope="module")
def clean(spark, odd_data):
    return read_clean_catalog(spark, odd_data)


@pytest.fixture(scope="module")
def unreadable(clean):
    """Return a catalog that raises when scanned, to verify that a restart does not read it."""
    return clean.where(F.assert_true(F.col("row_id").isNull()).isNull())


def test_feed_is_split_into_batches_by_arrival_time(input_table):
    feed_df = input_table(
        "listing_updates", [update(hour, "A", hour, 0) for hour in (0, 1, 1, 8, 9)]
    )
    batches = [
        sorted(row.update_id for row in batch.collect())
        for batch in split_by_arrival_time(feed_df)
    ]
    assert batches == [[0, 1, 1], [], [8, 9]]


def test_append_is_idempotent(spark, odd_data, output, halves):
    for batch in (halves[0], read_updates(spark, odd_data), halves[1]):
        catalog = RawCatalog(output, read_listings(spark, odd_data))
        catalog.apply(batch)
    assert_matches_sql(catalog.read(), "catalog_append", odd_data)


def test_empty_catalog_validates_feed_schema_and_starts_row_ids_at_one(
    input_table, output
):
    catalog = RawCatalog(output, input_table("app_listings", []))
    feed_df = input_table(
        "listing_updates", [update(9, "A", 0, 0), update(3, "B", 1, 0)]
    )
    with pytest.raises(SchemaError, match="rating is string, not double"):
        catalog.apply(feed_df.withColumn("rating", F.lit("4")))
    with pytest.raises(SchemaError, match="price"):
        catalog.apply(feed_df.drop("price"))
    catalog.apply(feed_df)
    assert_same_rows(catalog.read().select("row_id", "update_id"), [(1, 9), (2, 3)])


def test_appends_are_compacted_and_recover_from_interrupted_write(
    input_table, output, unreadable
):
    def make_batch(batch_id):
        # Each batch contains one new update and a duplicate of the previous one.
        ids = max(batch_id - 1, 0), batch_id
        return input_table("listing_updates", [update(100 - n, "A", n, 0) for n in ids])

    interrupted = RawCatalog(
        output, input_table("app_listings", [make_listing("A", row_id=-3)])
    )
    for batch_id in range(5):
        interrupted.apply(make_batch(batch_id))
        assert len(interrupted.appended.journal.versions()) <= 2
    simulate_interrupted_write(interrupted.appended.journal)
    restarted = RawCatalog(output, unreadable)
    for batch_id in 3, 4, 5:
        restarted.apply(make_batch(batch_id))
    assert restarted.appended.journal.last_number() == 6
    expected = [(-3, None), (-2, 100), (-1, 99), (0, 98), (1, 97), (2, 96), (3, 95)]
    assert_same_rows(restarted.read().select("row_id", "update_id"), expected)


def test_only_the_first_append_reads_the_original_listings(input_table, output):
    catalog = RawCatalog(
        output, input_table("app_listings", [make_listing("A", row_id=2**40)])
    )
    assert catalog.read().select("row_id", "update_id").collect() == [(2**40, None)]
    catalog.apply(input_table("listing_updates", [update(7, "B", 0, 0)]))
    files = list(Path(output.path).glob("original_listings/part-*"))
    assert files
    for file in files:
        # Corrupt the file so that any further scan fails.
        file.write_bytes(b"no longer Parquet")
    catalog.apply(
        input_table("listing_updates", [update(7, "B", 0, 0), update(5, "C", 1, 0)])
    )
    appended_df = catalog.appended.read().select("row_id", "app")
    assert_same_rows(appended_df, [(2**40 + 1, "B"), (2**40 + 2, "C")])


def test_merge_recovers_from_interrupted_write(
    odd_data, output, halves, clean, unreadable, any_size
):
    interrupted = AppendOnlyCatalog(output, clean)
    for batch in halves:
        interrupted.apply(batch)
    simulate_interrupted_write(interrupted.apps.journal)
    restarted = AppendOnlyCatalog(output, unreadable)
    for batch in halves:
        restarted.apply(batch)
    assert_matches_sql(restarted.read(), "clean_catalog_merge", odd_data)


def test_upsert_handles_late_and_replayed_batches(
    odd_data, output, halves, clean, unreadable
):
    CurrentCatalog(output, clean).apply(halves[0])
    simulate_interrupted_write(output.journal("current_catalog"))
    restarted = CurrentCatalog(output, unreadable)
    assert restarted.read().count() == clean.count()
    for batch in (halves[1], halves[0], halves[0]):
        restarted.apply(batch)
    assert_matches_sql(restarted.read(), "latest_listing_upsert", odd_data)


@pytest.mark.parametrize(
    "lost", [["refreshed_model"], ["refreshed_model", "counted_cells"]]
)
def test_model_recovers_from_interrupted_write(
    odd_data, output, halves, clean, unreadable, lost
):
    IncrementalModel(output, clean).apply(halves[0])
    for journal_name in lost:
        simulate_interrupted_write(output.journal(journal_name))
    restarted = IncrementalModel(output, unreadable)
    for batch in halves:
        restarted.apply(batch)
    effects_df = restarted.read().effects().drop("lam")
    assert_matches_sql(effects_df, "effects_incremental_refresh", odd_data)


def test_backtest_does_not_leak_same_day_data(spark, tmp_path):
    feed = [
        update(1, "B", 0, 0, rating=2.0),
        update(2, "C", 23, 0, rating=3.0, genres="New"),
        update(3, "B", 49, 0, rating=1e18),
        update(4, "D", 50, 0, rating=2.5),
        update(5, "E", 51, 0, rating=1e18, genres="New"),
    ]
    data_dir = write_tables(
        tmp_path, app_listings=[make_listing("A", row_id=1)], listing_updates=feed
    )
    daily_df = retraining_backtest(spark, data_dir).withColumn(
        "received_day", F.day("received_day")
    )
    assert_same_rows(daily_df, [(3, 1, 2, 1, 1, 2.0, 2.0), (5, 3, 2, 1, 2, 1.5, 0.5)])
