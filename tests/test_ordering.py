"""Test row numbering, running totals and top-N selection against an in-memory sort."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from starcast.operators.ordering import (
    keep_first,
    number_rows,
    running_total,
    top_per_group,
    top_rows,
)
from tests.support import assert_same_rows, get_physical_plan

SCHEMA = "id int, value int"
ROWS = list(
    enumerate(random.Random(1).choices([None, 7, 7, 7, 7, 7, *range(-4, 5)], k=600))
)
SORTED_ROWS = sorted(ROWS, key=lambda row: (row[1] is None, -(row[1] or 0), row[0]))


@pytest.fixture
def order(spark):
    return [F.desc_nulls_last("value"), "id"]


def test_number_rows(frame, order, any_size):
    numbered_df = number_rows(frame(ROWS, SCHEMA), order, "place", start=2**40)
    assert_same_rows(
        numbered_df, [(*row, 2**40 + index) for index, row in enumerate(SORTED_ROWS)]
    )


def test_number_rows_handles_empty_input(frame, order):
    assert number_rows(frame([], SCHEMA), order, "place").collect() == []


def test_running_total(frame, order, any_size):
    totals = accumulate(id_ for id_, _ in SORTED_ROWS)
    expected = [(*row, total) for row, total in zip(SORTED_ROWS, totals)]
    assert_same_rows(running_total(frame(ROWS, SCHEMA), order, "id", "total"), expected)


def test_top_rows_breaks_ties_at_the_limit(frame, order):
    expected = [(rank, *row) for rank, row in enumerate(SORTED_ROWS[:5], start=1)]
    assert_same_rows(top_rows(frame(ROWS, SCHEMA), order, 5), expected)


def test_keep_first_treats_null_as_a_key(frame, any_size):
    first_id_by_value = {value: id_ for id_, value in reversed(ROWS)}
    deduplicated_df = keep_first(frame(ROWS, SCHEMA), ["value"], ["id"])
    assert_same_rows(
        deduplicated_df, [(id_, value) for value, id_ in first_id_by_value.items()]
    )


@pytest.mark.parametrize("limit", [1, 20])
def test_group_limit_is_applied_before_the_shuffle(frame, limit):
    plan = get_physical_plan(
        top_per_group(frame(ROWS, SCHEMA), ["value"], ["id"], limit)
    )
    before_shuffle = plan.split("Exchange")[-1]
    assert f"row_number(), {limit}, Partial" in before_shuffle


def test_group_limit_above_pushdown_threshold_is_rejected(frame):
    with pytest.raises(ValueError, match="windowGroupLimitThreshold"):
        top_per_group(frame(ROWS, SCHEMA), ["value"], ["id"], 5000)
