"""Tests for incremental history merges, whose cost scales with batch size even for late data."""

import random
from datetime import timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from starcast.catalog.history import ListingHistory
from starcast.plans.common import read_clean_catalog
from starcast.sources.keyed_table import KeyedTable
from tests.odd_tables import FEED_START, make_listing, update, write_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    simulate_interrupted_write,
    get_physical_plan,
)


@pytest.fixture
def catalog(spark, tmp_path):
    rows = [make_listing("A", row_id=1), make_listing("B", row_id=2)]
    return read_clean_catalog(spark, write_tables(tmp_path / "data", app_listings=rows))


def read_latest_journal_version(history):
    journal = history.links.journal
    return journal.read(journal.versions()[-1:])


def test_late_update_corrects_adjacent_versions(input_table, output, catalog):
    unchanged_df = input_table("listing_updates", [update(7, "A", 5, 5)])
    late_df = input_table("listing_updates", [update(8, "A", 9, 2, rating=1.0)] * 2)
    interrupted = ListingHistory(output, catalog)
    interrupted.apply(unchanged_df)
    assert interrupted.read().count() == 2
    interrupted.apply(late_df)
    simulate_interrupted_write(interrupted.links.journal)

    history = ListingHistory(output, catalog)
    for batch in unchanged_df, late_df, late_df:
        history.apply(batch)
    start = FEED_START.timestamp()
    hours = [
        (F.unix_seconds(name) - start) / 3600 for name in ("valid_from", "valid_to")
    ]
    expected = [
        ("A", 1, 4.0, None, None, 2.0, False),
        ("A", 2, 1.0, 8, 2.0, 5.0, False),
        ("A", 3, 4.0, 7, 5.0, None, True),
        ("B", 1, 4.0, None, None, None, True),
    ]
    columns = "app", "version_no", "rating", "update_id", *hours, "is_current"
    assert_same_rows(history.read().select(*columns), expected)
    assert history.links.journal.last_number() == 3


def test_one_late_update_to_a_long_history_writes_two_rows(
    input_table, output, catalog, monkeypatch
):
    history = ListingHistory(output, catalog)
    hourly_updates = [
        update(hour, "A", hour, hour, rating=1.0 + hour % 2) for hour in range(10_000)
    ]
    for rows in hourly_updates, [update(-1, "B", 0, 0)]:
        history.apply(input_table("listing_updates", rows))

    fetched_dfs, read_keys = [], KeyedTable.read_keys

    def spy_read_keys(keys):
        fetched_dfs.append(read_keys(history.links, keys))
        return fetched_dfs[-1]

    monkeypatch.setattr(history.links, "read_keys", spy_read_keys)
    history.apply(input_table("listing_updates", [update(10_000, "A", 10_000, 5000.5)]))
    written_df = read_latest_journal_version(history).select(
        "earlier.update_id", "later.update_id"
    )
    assert_same_rows(written_df, [(5000, 10_000), (10_000, 5001)])
    assert fetched_dfs[0].count() < 600

    versions_df = history.read().where(
        "app = 'A' AND update_id IN (5000, 10000, 5001, 9999)"
    )
    expected = [(5000, 5002), (10_000, 5003), (5001, 5004), (9999, 10_002)]
    assert_same_rows(versions_df.select("update_id", "version_no"), expected)
    assert (
        history.links.read().groupBy("period").count().agg(F.max("count")).first()[0]
        < 600
    )


def test_out_of_order_updates_are_linked_across_any_time_gap(
    spark, input_table, output, tmp_path, any_size
):
    rng = random.Random(3)
    ids = {rng.choice([-1, 1]) * int(2 ** rng.uniform(0, 62)) for _ in range(700)}
    feed = []
    for update_id in rng.sample(sorted(ids), len(ids)):
        offset = timedelta(
            microseconds=rng.choice([-1, 0, 1]) * 2 ** rng.uniform(0, 52)
        )
        seen_at = FEED_START + offset if rng.random() < 0.8 else None
        app = rng.choice(["A", "A", "A", "New", "", None])
        rating = rng.choice([3.0, 4.0])
        feed.append(update(update_id, app, 0, None, seen_at=seen_at, rating=rating))
    rows = [
        make_listing("A", row_id=1),
        make_listing(None, row_id=2),
        make_listing("Quiet", row_id=3),
    ]
    data_dir = write_tables(tmp_path / "data", app_listings=rows, listing_updates=feed)

    history = ListingHistory(output, read_clean_catalog(spark, data_dir))
    for batch in feed[:20], feed[10:300], feed[300:330], feed[250:]:
        history.apply(input_table("listing_updates", batch))
    assert_matches_sql(history.read(), "listing_history", data_dir)
    assert history.links.read().count() == len(feed) + 5


def test_point_in_time_reads_exclude_later_updates(input_table, output, catalog):
    history = ListingHistory(output, catalog)
    changes = [
        update(1, "A", 0, 5, rating=1.0),
        update(2, "A", 0, 5, rating=2.0),
        update(3, "A", 0, 9, rating=3.0),
        update(4, "New", 0, 7, rating=5.0),
        update(5, "B", 0, None, rating=3.5),
    ]
    history.apply(input_table("listing_updates", changes))

    ratings_before = {
        5: {"A": 4.0, "B": 3.5},
        7: {"A": 2.0, "B": 3.5},
        10: {"A": 3.0, "B": 3.5, "New": 5.0},
    }
    for hour, ratings in ratings_before.items():
        snapshot_df = history.catalog_before(FEED_START + timedelta(hours=hour))
        assert_same_rows(snapshot_df.select("app", "rating"), ratings.items())
        assert "Exchange" not in get_physical_plan(snapshot_df)

    ratings_before[None] = {"A": 4.0, "B": 4.0}
    cases = list(enumerate(product(["A", "B", "New", "Unknown"], ratings_before)))
    query_df = input_table(
        "listing_updates", [update(n, app, 0, hour) for n, (app, hour) in cases]
    )
    expected = [(n, ratings_before[hour].get(app)) for n, (app, hour) in cases]
    assert_same_rows(
        history.with_known(query_df).select("update_id", "known.rating"), expected
    )


def test_large_batch_reads_one_period_per_app(
    input_table, output, catalog, monkeypatch
):
    history = ListingHistory(output, catalog)
    key_counts = []

    def spy_read_keys(keys, *args):
        key_counts.append(keys.distinct().count())
        return KeyedTable.read_keys(history.links, keys, *args)

    monkeypatch.setattr(history.links, "read_keys", spy_read_keys)
    apps = ["a/b", "/", "0", "é", "", None]
    for offset in 0, 1:
        app_hours = product(enumerate(apps), range(offset, 20, 2))
        batch = [
            update(20 * n + hour, app, 0, hour, rating=1.0 + hour)
            for (n, app), hour in app_hours
        ]
        history.apply(input_table("listing_updates", batch))

    versions_df = (
        history.read()
        .where("update_id IS NOT NULL")
        .select("app", "version_no", "rating")
    )
    assert_same_rows(
        versions_df, [(app, n, float(n)) for app in apps for n in range(1, 21)]
    )
    assert key_counts == [len(apps)] * 2
