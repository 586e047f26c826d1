"""Tests for the challenger models, evaluated on holdout data."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from starcast.models.additive import AdditiveModel, fit
from starcast.models.forest import ResidualForest, fit_residual_forest
from starcast.models.linear import CANDIDATE_PENALTIES, leave_one_out_penalties
from starcast.operators.cells import aggregate_to_cells
from starcast.plans.common import read_clean_catalog
from starcast.plans.fitting import linear_rating_model, nonlinear_rating_model
from starcast.schema import FACTORS
from starcast.sources.scratch import checkpoint
from tests import brute_force
from tests.odd_tables import make_listing, write_tables
from tests.support import (
    assert_same_rows,
    parametrize_job_runs,
    session_settings,
    fetch_sql_records,
)


def rmse(rows):
    return math.sqrt(np.mean([(row.rating - row.pred) ** 2 for row in rows]))


@parametrize_job_runs([linear_rating_model, nonlinear_rating_model], ["sf0.01"])
def test_challenger_outperforms_all_seven_models_on_holdout(run, name):
    # A holdout this large (about 1,600 rows) is needed to distinguish improvement from noise.
    best_rmse = min(
        step["rmse"] for step in fetch_sql_records("model_leaderboard", run.data_dir)
    )
    assert rmse(run.rows) < best_rmse


@parametrize_job_runs([linear_rating_model, nonlinear_rating_model], ["odd"])
def test_challenger_scores_every_edge_case_holdout_row(run, name):
    apps = fetch_sql_records("holdout_scores", run.data_dir)
    holdout = [(app["row_id"], app["rating"]) for app in apps]
    assert_same_rows([row[:2] for row in run.rows], holdout)
    errors = {
        step["step"]: step["rmse"]
        for step in fetch_sql_records("model_leaderboard", run.data_dir)
    }
    assert rmse(run.rows) < errors[1]


@pytest.mark.job(linear_rating_model, "odd")
def test_weights_table_matches_saved_model(run):
    saved_model = AdditiveModel.load(run.output.table("linear_model"))
    assert_same_rows(
        run.output.table("linear_weights").read(), saved_model.effects().collect()
    )


@pytest.mark.parametrize("job", [linear_rating_model, nonlinear_rating_model])
def test_challenger_handles_two_row_input(spark, tmp_path, job):
    data_dir = write_tables(
        tmp_path,
        app_listings=[make_listing("A", row_id=1), make_listing("B", row_id=2)],
    )
    assert_same_rows(job(spark, data_dir).select("rating", "pred"), [(4.0, 4.0)])


def test_leave_one_out_penalties_match_brute_force(spark, odd_data):
    cells = checkpoint(
        aggregate_to_cells(read_clean_catalog(spark, odd_data), FACTORS, "rating")
    )
    initial_penalties = dict.fromkeys(FACTORS, 10)
    clean_rows = fetch_sql_records("catalog_clean", odd_data)
    model = brute_force.fit(clean_rows, initial_penalties)
    expected = {}
    for factor in FACTORS:
        residuals_by_level = defaultdict(list)
        for app in clean_rows:
            residuals_by_level[app[factor]].append(
                model.miss(app) + model.effects[factor][app[factor]]
            )
        errors = sum(
            (
                residual
                - (sum(residuals) - residual)
                / (len(residuals) - 1 + CANDIDATE_PENALTIES)
            )
            ** 2
            for residuals in residuals_by_level.values()
            for residual in residuals
        )
        expected[factor] = CANDIDATE_PENALTIES[errors.argmin()]
    assert leave_one_out_penalties(fit(cells, initial_penalties), cells) == expected


def test_forest_learns_interaction_and_predicts_same_after_reload(frame, output):
    rng = random.Random(1)
    inputs = [(n, rng.choice("ab"), rng.random(), rng.random()) for n in range(4000)]
    df = frame(
        [
            (n, category, x, y, float(x > y) + (category == "a"))
            for n, category, x, y in inputs
        ],
        "row_id bigint, shelf string, x double, y double, rating double",
    )
    train_df = df.where("row_id >= 500")
    holdout_df = df.where("row_id < 500")
    model = fit_residual_forest(train_df, "rating", ["shelf"], ["x", "y"])
    model.save(output)
    predictions = ResidualForest.load(output).predict(holdout_df).collect()
    assert_same_rows(model.predict(holdout_df), predictions)
    # The best purely additive model has an RMSE of 0.29.
    assert rmse(predictions) < 0.2


def test_forest_trains_on_entire_small_table_regardless_of_partitioning(spark, frame):
    df = frame(
        [
            (n, "a", float(n % 2), float(n // 2 % 2), float(n % 4 in (1, 2)))
            for n in range(70)
        ],
        "row_id bigint, shelf string, x double, y double, rating double",
    )
    model = fit_residual_forest(df, "rating", ["shelf"], ["x", "y"])
    predictions = model.predict(df).collect()
    # No purely additive model can reach an RMSE below 0.5.
    assert rmse(predictions) < 0.3
    sample_counts = [
        tree._java_obj.rootNode().impurityStats().count() for tree in model.forest.trees
    ]
    assert np.mean(sample_counts) > 0.9 * 70

    conf_overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.leafNodeDefaultParallelism": "7",
    }
    with session_settings(spark, conf_overrides):
        refitted = fit_residual_forest(
            df.repartition(5), "rating", ["shelf"], ["x", "y"]
        )
    assert_same_rows(refitted.predict(df), predictions)


@pytest.mark.job(linear_rating_model, "odd")
def test_saved_linear_model_scores_clean_rows_without_preprocessing(spark, run):
    saved_model = AdditiveModel.load(run.output.table("linear_model"))
    scored_df = saved_model.predict(
        read_clean_catalog(spark, run.data_dir), unknown=0.0
    )
    holdout_df = scored_df.where(
        scored_df.row_id.isin([row.row_id for row in run.rows])
    )
    assert_same_rows(holdout_df.select(*run.columns), run.rows)
