"""Tests that the as-of join matches a brute-force lookup regardless of partitioning."""

import random

from pyspark.sql import functions as F

from starcast.operators import as_of
from starcast.operators.as_of import as_of_join
from starcast.sources.scratch import spool
from tests.support import assert_same_rows

# These column names deliberately collide with the operator's internal column names.
ROWS_SCHEMA = "key string, time int, block int, value string"
EVENTS_SCHEMA = "key string, salt int, value string"


def run_as_of_join(left_df, events_df):
    return as_of_join(left_df, F.col("time"), events_df, F.col("salt"), "key", "value")


def nulls_first_key(time):
    return time is not None, time or 0


def test_each_row_gets_latest_value_for_its_key(frame, any_size):
    rng = random.Random(1)
    keys = ["crowded"] * 6 + ["a", "z", "", None]
    times = [None, *range(-20, 20)]
    rows = [
        (rng.choice([*keys, "new"]), rng.choice(times), n, "old") for n in range(500)
    ]
    rows += rows[:20]
    key_time_pairs = dict.fromkeys(
        (rng.choice(keys), rng.choice(times)) for _ in range(25)
    )
    events = [
        (*pair, str(n) if n % 5 else None) for n, pair in enumerate(key_time_pairs)
    ]

    def get_latest_value(key, time):
        history = [
            (nulls_first_key(ts), value)
            for event_key, ts, value in events
            if event_key == key and value
        ]
        return max(
            (event for event in history if event[0] <= nulls_first_key(time)),
            default=[None],
        )[-1]

    expected = [(key, time, n, get_latest_value(key, time)) for key, time, n, _ in rows]
    assert_same_rows(
        run_as_of_join(frame(rows, ROWS_SCHEMA), frame(events, EVENTS_SCHEMA)), expected
    )


def test_event_propagates_across_all_partitions_of_skewed_key(
    spark, frame, many_tasks, monkeypatch
):
    spooled = []

    def spool_spy(df):
        spooled.append(spool(df))
        return spooled[-1]

    monkeypatch.setattr(as_of, "spool", spool_spy)
    skewed_df = spark.range(8000).selectExpr("'crowded' AS key", "5 AS time", "id")
    events_df = frame(
        [("a", 1, "other"), ("crowded", 5, "due"), ("crowded", 6, "late")],
        EVENTS_SCHEMA,
    )
    assert_same_rows(
        run_as_of_join(skewed_df, events_df).groupBy("value").count(), [("due", 8000)]
    )
    assert spooled[0].groupBy("block").count().agg(F.max("count")).first()[0] < 8000 / 4


def test_handles_empty_input_on_either_side(frame):
    left_df = frame([("a", 1, 0, "old")], ROWS_SCHEMA)
    events_df = frame([("a", 1, "new")], EVENTS_SCHEMA)
    assert_same_rows(
        run_as_of_join(left_df, frame([], EVENTS_SCHEMA)), [("a", 1, 0, None)]
    )
    assert run_as_of_join(frame([], ROWS_SCHEMA), events_df).isEmpty()


def test_spool_stores_key_once_per_row_and_skips_null_valued_events(frame, monkeypatch):
    spooled = []

    def spool_spy(df):
        spooled.append(spool(df))
        return spooled[-1]

    monkeypatch.setattr(as_of, "spool", spool_spy)
    left_df = frame([("A long name", 3, 0, "old")], ROWS_SCHEMA)
    events_df = frame(
        [("A long name", 1, "new"), ("A long name", 2, None)], EVENTS_SCHEMA
    )
    assert_same_rows(run_as_of_join(left_df, events_df), [("A long name", 3, 0, "new")])
    assert [repr(row).count("A long name") for row in spooled[0].collect()] == [1, 1]
