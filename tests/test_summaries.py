"""Tests for the accuracy of approximate aggregates and for histogram binning."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from starcast.operators.counting import frequent_values
from starcast.operators.histogram import histogram
from starcast.plans.profiling import approx_distinct_counts, approx_quartiles
from starcast.schema import LISTING_COLUMNS
from tests import brute_force
from tests.support import assert_same_rows, get_sample_data_dir, fetch_sql_records


@pytest.fixture(params=["odd", "sample"])
def data(request, odd_data):
    return odd_data if request.param == "odd" else get_sample_data_dir("sf0.01")


def test_approx_distinct_counts_are_within_three_percent(spark, data):
    listings = brute_force.read_table(data, "app_listings")
    estimates = approx_distinct_counts(spark, data).collect()
    assert sorted(row.column_name for row in estimates) == sorted(LISTING_COLUMNS)
    for column, n_rows, estimate in estimates:
        assert n_rows == len(listings)
        assert estimate == pytest.approx(
            len({repr(row[column]) for row in listings}), rel=0.03
        )


def test_approx_quartiles_are_observed_values_within_rank_tolerance(spark, data):
    clean_records = fetch_sql_records("catalog_clean", data)
    estimates = approx_quartiles(spark, data).collect()
    assert len(estimates) == 3 * len({app["category"] for app in clean_records})
    for category, column, n, *quartiles in estimates:
        category_values = (
            app[column] for app in clean_records if app["category"] == category
        )
        values = np.array([value for value in category_values if value is not None])
        assert n == len(values)
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles):
            if n:
                assert estimate in values
                assert np.mean(values < estimate) <= quantile + 0.01
                assert np.mean(values <= estimate) >= quantile - 0.01
            else:
                assert estimate is None


def test_frequent_values_threshold_is_inclusive(frame):
    values = (
        ["flood"] * 400 + [None] * 10 + ["nearly"] * 9 + [str(n) for n in range(581)]
    )
    df = frame([(value,) for value in values], "name string")
    assert_same_rows(
        frequent_values(df, "name", one_in=100), [("flood", 400), (None, 10)]
    )


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([0.0, 0.5, 0.51, 3.0], [(1, 0.0, 2), (2, 1.0, 1), (3, 2.0, 0), (4, 3.0, 1)]),
        ([-1.2, 1.8], [(1, -1.0, 1), (2, 0.0, 0), (3, 1.0, 0), (4, 2.0, 1)]),
        ([0.3, 0.1 + 0.2, None, math.nan], [(1, 0.3, 2)]),
        ([], []),
    ],
    ids=["closed on the right", "centred on multiples", "equal values", "no values"],
)
def test_histogram(frame, values, expected):
    df = frame([(value,) for value in values], "value double")
    assert_same_rows(histogram(df, F.col("value"), bins=4), expected)
