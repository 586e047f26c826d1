"""Test quantiles, stratification and sampling against full-sort reference implementations."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from starcast.models.split import Split
from starcast.operators.quantiles import exact_quantiles
from starcast.operators.sampling import stratified_sample_conditions, quartile_strata
from starcast.plans.preparing import approx_stratified_sample
from tests import brute_force
from tests.support import assert_same_rows, fetch_sql_records

SCHEMA = "id bigint, value double"
CONTINUOUS_VALUES = np.random.default_rng(1).lognormal(size=3000).tolist()


@pytest.mark.parametrize(
    "values",
    [[2.0], [1.0, 4.0], [1.0, 1.0, 2.0, 9.0], CONTINUOUS_VALUES + [1.0] * 1500],
    ids=len,
)
def test_exact_quantiles(frame, values, any_size):
    probabilities = [Fraction(step, 8) for step in range(9)]
    df = frame(enumerate([*values, None, math.nan, math.inf]), SCHEMA)
    quantiles = exact_quantiles(df, "value", probabilities)
    expected = np.quantile(values, list(map(float, probabilities)))
    assert [float(q.value) for q in quantiles] == pytest.approx(expected, rel=1e-12)
    assert [q.rows_up_to for q in quantiles] == [np.sum(values <= q) for q in expected]


@pytest.mark.parametrize(
    "values",
    [
        [3.0] * 25,
        [1.0, 2.0],
        [1.0] * 60 + [2.0] * 39,
        [1.0] + [5.0] * 30,
        CONTINUOUS_VALUES,
    ],
    ids=[
        "constant",
        "cuts in one gap",
        "cuts on the minimum",
        "cuts on the maximum",
        "continuous",
    ],
)
def test_sampling_selects_lowest_hashes_per_stratum(frame, values):
    ids = random.Random(2).sample(range(-(2**40), 2**40), len(values))
    ids_by_stratum = defaultdict(list)
    for id_, stratum in zip(ids, brute_force.assign_strata(values)):
        ids_by_stratum[stratum].append(id_)
    expected = []
    for stratum, stratum_ids in ids_by_stratum.items():
        sample_size = -(-len(stratum_ids) // 10)
        first, second = (
            brute_force.sample_ids_by_hash(stratum_ids, seed, sample_size)
            for seed in (1, 9)
        )
        expected += [
            (id_, stratum, len(stratum_ids), id_ in first, id_ in second)
            for id_ in stratum_ids
        ]

    df = frame(zip(ids, values), SCHEMA)
    strata = quartile_strata(df, "value")
    sample_conditions = stratified_sample_conditions(df, strata, "id", 0.1, [1, 9])
    assert_same_rows(
        df.select("id", strata.number(), strata.size(), *sample_conditions), expected
    )


@pytest.mark.parametrize(
    ("share", "count"), [(0.07, 7), (0.001, 1), (0.99, 99), (1, 100)]
)
def test_sample_fraction_is_treated_as_an_exact_decimal(spark, share, count):
    df = spark.range(100).withColumn("value", F.lit(1.0))
    (is_sampled,) = stratified_sample_conditions(
        df, quartile_strata(df, "value"), "id", share, [1]
    )
    assert df.where(is_sampled).count() == count


@pytest.mark.parametrize("low_tickets", [True, False])
def test_sampling_is_exact_with_skewed_hashes(frame, low_tickets):
    low_hash_ids = brute_force.sample_ids_by_hash(
        range(40_000), 1, 1000 if low_tickets else 39_000
    )
    ids = sorted(low_hash_ids if low_tickets else set(range(40_000)) - low_hash_ids)
    df = frame([(id_, 1.0) for id_ in ids], SCHEMA)
    (is_sampled,) = stratified_sample_conditions(
        df, quartile_strata(df, "value"), "id", 0.1, [1]
    )
    expected = brute_force.sample_ids_by_hash(ids, 1, 100)
    assert {row.id for row in df.where(is_sampled).collect()} == expected


def test_sampling_rejects_duplicate_ids_and_invalid_fractions(frame):
    df = frame([(1, 1.0)] * 20, SCHEMA)
    strata = quartile_strata(df, "value")
    with pytest.raises(ValueError, match="share an id"):
        stratified_sample_conditions(df, strata, "id", 0.1, [1])
    with pytest.raises(ValueError, match="share to draw"):
        stratified_sample_conditions(df, strata, "id", 10, [1])


def test_holdout_excludes_unseen_levels_but_keeps_new_combinations(frame, any_size):
    unseen_id_1, unseen_id_2, new_pair_id, null_level_id = (
        brute_force.sample_ids_by_hash(range(40), 1, 4)
    )
    levels = {id_: [("a", "x"), ("b", "y"), (None, "y")][id_ % 3] for id_ in range(40)}
    levels |= {unseen_id_1: ("new", "x"), unseen_id_2: ("new", "y")}
    levels |= {new_pair_id: ("a", "y"), null_level_id: (None, "x")}
    schema = "row_id bigint, score double, shelf string, kind string"
    df = frame([(id_, 4.0, *pair) for id_, pair in levels.items()], schema)
    split = Split(df, "score", ["shelf", "kind"])
    assert {row.row_id for row in split.rows.where("held").collect()} == {
        new_pair_id,
        null_level_id,
    }
    uncovered_df = split.uncovered().select("row_id", "new_shelf", "new_kind")
    assert_same_rows(
        uncovered_df, [(unseen_id_1, True, False), (unseen_id_2, True, False)]
    )


def test_approximate_strata_are_near_quartiles_with_exact_sample_sizes(spark, odd_data):
    rows = approx_stratified_sample(spark, odd_data).collect()
    clean_apps = fetch_sql_records("catalog_clean", odd_data)
    assert_same_rows(
        [row[:2] for row in rows],
        [(app["row_id"], app["reviews"]) for app in clean_apps],
    )
    assert all((row.stratum == 0) == (row.reviews is None) for row in rows)

    reviews = np.array([row.reviews for row in rows if row.stratum])
    for stratum in (1, 2, 3):
        boundary = max(row.reviews for row in rows if row.stratum == stratum)
        assert all(row.reviews > boundary for row in rows if row.stratum > stratum)
        assert (
            np.mean(reviews < boundary) - 0.01
            <= stratum / 4
            <= np.mean(reviews <= boundary) + 0.01
        )
    stratum_sizes = Counter(row.stratum for row in rows)
    sample_sizes = Counter(row.stratum for row in rows if row.drawn)
    assert sample_sizes == {
        stratum: -(-size // 10) for stratum, size in stratum_sizes.items()
    }
