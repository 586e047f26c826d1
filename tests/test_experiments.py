"""Tests for jobs that fit multiple models, compared with a brute-force fit of each model."""

from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starcast.catalog.assessment import CANDIDATE_FACTORS
from starcast.catalog.study import StudySettings
from starcast.models.joint import FitStalledError, fit_jointly
from starcast.operators.bootstrap import NUM_BAGS, bootstrap_means
from starcast.operators.cells import aggregate_to_cells
from starcast.plans import fitting, judging
from starcast.plans.common import read_clean_catalog
from starcast.schema import FACTORS
from starcast.sources.scratch import checkpoint
from tests import brute_force
from tests.odd_tables import make_listing, write_tables
from tests.support import assert_same_rows, parametrize_job_runs, fetch_sql_records

UNIFORM_PENALTIES = dict.fromkeys(FACTORS, 10)


@pytest.fixture(scope="module")
def clean(odd_data):
    return fetch_sql_records("catalog_clean", odd_data)


def rows_to_model(rows):
    model = brute_force.Model(rows[0].mu, {factor: {} for factor in FACTORS})
    for row in rows:
        is_install_tier = row.factor == "installs" and row.level_text is not None
        model.effects[row.factor][
            int(row.level_text) if is_install_tier else row.level_text
        ] = row.effect
    return model


def test_seed_and_holdout_share_are_configurable(spark, odd_data, clean):
    penalties, errors = brute_force.tune_penalties(
        [brute_force.split(clean, seed=42, percent=25)]
    )
    result_df = fitting.best_penalties(
        spark, odd_data, StudySettings(seed=42, holdout_share=0.25)
    )
    assert_same_rows(result_df, zip((1, 2, 3), FACTORS, penalties.values(), errors))


def test_cross_validation_matches_brute_force(spark, odd_data, clean, any_size):
    def get_fold_rows(fold, is_holdout):
        return [row for row in clean if (row["row_id"] % 5 == fold) == is_holdout]

    folds = [
        (get_fold_rows(fold, False), get_fold_rows(fold, True)) for fold in range(5)
    ]
    penalties, errors = brute_force.tune_penalties(folds)
    result_df = fitting.cross_validated_penalties(spark, odd_data)
    assert_same_rows(result_df, zip((1, 2, 3), FACTORS, penalties.values(), errors))


def test_cross_validation_requires_two_non_empty_folds(spark, tmp_path):
    rows = [make_listing(f"App {n}", row_id=5 * n, rating=n / 2) for n in range(8)]
    result_df = fitting.cross_validated_penalties(
        spark, write_tables(tmp_path, app_listings=rows)
    )
    assert_same_rows(result_df.select("lam", "rmse"), [(0.0, None)] * 3)


@pytest.mark.job(judging.repeated_holdout_error, "odd")
def test_repeated_holdouts_match_brute_force(run, clean):
    expected = []
    for seed in range(1, 6):
        train, holdout = brute_force.split(clean, seed)
        unregularized_errors = brute_force.compute_stage_errors(
            train, holdout, dict.fromkeys(FACTORS, 0)
        )
        penalties, tuned_errors = brute_force.tune_penalties([(train, holdout)])
        steps = zip(
            [None, 0.0, 0.0, 0.0, *penalties.values()],
            unregularized_errors + tuned_errors,
        )
        expected += [
            (seed, step, len(holdout), *result)
            for step, result in enumerate(steps, start=1)
        ]
    assert_same_rows(run.rows, expected)


@pytest.mark.job(judging.effect_order_comparison, "odd")
def test_factor_order_comparison_matches_brute_force(run, clean):
    expected = []
    for order in permutations(FACTORS):
        penalties, errors = brute_force.tune_penalties(
            [brute_force.split(clean)], order
        )
        expected.append((",".join(order), *penalties.values(), errors[-1]))
    assert_same_rows(run.rows, expected)


@pytest.mark.job(judging.untouched_test_error, "odd")
def test_tuning_on_inner_validation_split_matches_brute_force(run, clean):
    train, holdout = brute_force.split(clean)
    penalties, tuning_errors = brute_force.tune_penalties(
        [brute_force.split(train, seed=2)]
    )
    test_errors = brute_force.compute_stage_errors(train, holdout, penalties)[1:]
    expected = zip((1, 2, 3), FACTORS, penalties.values(), tuning_errors, test_errors)
    assert_same_rows(run.rows, expected)


@pytest.mark.job(judging.listed_holdout_error, "odd")
def test_predefined_holdouts_match_brute_force(run, clean):
    picks = brute_force.read_table(run.data_dir, "row_picks")
    expected = []
    for list_name in {pick["list_name"] for pick in picks}:
        holdout_ids = {
            pick["row_id"] for pick in picks if pick["list_name"] == list_name
        }
        holdout = [row for row in clean if row["row_id"] in holdout_ids]
        model = brute_force.fit(
            [row for row in clean if row["row_id"] not in holdout_ids],
            UNIFORM_PENALTIES,
        )
        scored_rows = list(filter(model.knows, holdout))
        rmse = model.rmse(scored_rows)
        counts = (len(clean) - len(holdout), len(holdout), len(scored_rows))
        expected.append(
            (list_name, *counts, rmse, rmse if scored_rows == holdout else None)
        )
    assert_same_rows(run.rows, expected)


def test_holding_out_all_rows_yields_null_errors(spark, tmp_path):
    picks = [{"row_id": 1, "list_name": None}]
    data_dir = write_tables(
        tmp_path, app_listings=[make_listing("Only", row_id=1)], row_picks=picks
    )
    assert_same_rows(
        judging.listed_holdout_error(spark, data_dir), [(None, 0, 1, 0, None, None)]
    )


def test_predefined_holdout_ratings_do_not_leak_into_training(spark, tmp_path):
    def compute_errors(rating):
        rows = [make_listing(f"App {n}", row_id=n, rating=1 + n / 7) for n in range(20)]
        rows.append(
            make_listing("Unscored", row_id=20, rating=rating, genres="Its own")
        )
        picks = [{"row_id": row_id, "list_name": "spot"} for row_id in (3, 4, 20)]
        data_dir = write_tables(
            tmp_path / str(rating), app_listings=rows, row_picks=picks
        )
        return judging.listed_holdout_error(spark, data_dir).collect()

    expected = [("spot", 18, 3, 2, np.hypot(43 / 42, 37 / 42) / np.sqrt(2), None)]
    for rating in 4.0, 1e18:
        assert_same_rows(compute_errors(rating), expected)


@pytest.mark.job(judging.forward_effect_selection, "odd")
def test_forward_selection_matches_brute_force(run, clean):
    def count_digits(reviews):
        return None if reviews is None or reviews < 0 else len(str(reviews))

    rows = [row | {"review_digits": count_digits(row["reviews"])} for row in clean]
    train, holdout = brute_force.split(rows)
    selected = {}
    expected = [(0, None, brute_force.fit(train, {}).rmse(holdout))]
    while candidates := [
        name for name in (*FACTORS, *CANDIDATE_FACTORS) if name not in selected
    ]:
        models = {
            name: brute_force.fit(train, selected | {name: 10}) for name in candidates
        }
        errors = {name: model.rmse(holdout) for name, model in models.items()}
        best_factor = min(errors, key=errors.get)
        if expected[-1][2] - errors[best_factor] <= 0.0001:
            break
        selected[best_factor] = 10
        expected.append((len(selected), best_factor, errors[best_factor]))
    assert len(selected) > 2
    assert_same_rows(run.rows, expected)


@parametrize_job_runs([fitting.joint_penalty_search], ["odd", "sf0.001"])
def test_refined_penalties_are_coordinate_wise_optimal(run, name):
    train, holdout = brute_force.split(fetch_sql_records("catalog_clean", run.data_dir))
    [(*penalty_values, rmse, greedy_rmse)] = run.rows
    penalties = dict(zip(FACTORS, penalty_values))
    assert set(penalty_values) <= set(brute_force.PENALTY_GRID)
    assert greedy_rmse == pytest.approx(
        brute_force.tune_penalties([(train, holdout)])[1][-1], abs=1e-12
    )
    assert rmse <= greedy_rmse
    assert rmse == pytest.approx(brute_force.fit(train, penalties).rmse(holdout), 1e-12)
    for factor in FACTORS:
        grid_errors = brute_force.fit(
            train, penalties | {factor: brute_force.PENALTY_GRID}
        ).rmse(holdout)
        assert grid_errors.min() > rmse - 1e-8


@pytest.mark.job(fitting.joint_effects, "odd")
def test_joint_fit_reaches_and_reports_minimum_loss(run, clean):
    model = rows_to_model(run.rows)
    loss = brute_force.ridge_loss(clean, model, 10)
    assert all(map(model.knows, clean))
    assert loss <= 1.0001 * brute_force.ridge_loss(
        clean, brute_force.fit_ridge(clean, FACTORS, 10), 10
    )
    first, *_, last = (
        run.output.table("joint_fit_history").read().orderBy("iteration").collect()
    )
    single_pass_model = brute_force.fit(clean, UNIFORM_PENALTIES)
    assert first.loss == pytest.approx(
        brute_force.ridge_loss(clean, single_pass_model, 10)
    )
    assert last.settled and not first.settled
    assert first.loss > last.loss == pytest.approx(loss, rel=1e-9)


def test_joint_fit_converges_when_most_levels_are_rare(spark, odd_data, clean):
    cells = checkpoint(
        aggregate_to_cells(read_clean_catalog(spark, odd_data), FACTORS, "rating")
    )
    joint_fit = fit_jointly(cells, dict.fromkeys(FACTORS, 3), common_levels=4)
    min_loss = brute_force.ridge_loss(
        clean, brute_force.fit_ridge(clean, FACTORS, 3), 3
    )
    model = rows_to_model(joint_fit.model.effects().collect())
    assert brute_force.ridge_loss(clean, model, 3) <= 1.0001 * min_loss
    assert len(joint_fit.history) > 3
    assert all(
        step.loss - step.gap <= min_loss <= step.loss for step in joint_fit.history
    )


def test_size_estimates_do_not_compound_over_iterations(spark, odd_data):
    cells = checkpoint(
        aggregate_to_cells(read_clean_catalog(spark, odd_data), FACTORS, "rating")
    )
    joint_fit = fit_jointly(cells, UNIFORM_PENALTIES, common_levels=1)
    assert [step.settled for step in joint_fit.history[:4]] == [False] * 4
    plan = joint_fit.model.effects()._jdf.queryExecution().optimizedPlan()
    assert plan.stats().sizeInBytes() < 10**6


@pytest.mark.job(judging.rmse_bootstrap_interval, "sf0.001")
def test_bootstrap_intervals_match_row_level_resampling(run):
    train, holdout = brute_force.split(fetch_sql_records("catalog_clean", run.data_dir))
    tuned_penalties = list(brute_force.tune_penalties([(train, holdout)])[0].items())
    step_penalties = [dict.fromkeys(FACTORS[:count], 0) for count in range(4)]
    step_penalties += [dict(tuned_penalties[:count]) for count in (1, 2, 3)]
    resamples = np.random.default_rng(1).integers(
        len(holdout), size=(20_000, len(holdout))
    )
    for row, penalties in zip(sorted(run.rows), step_penalties, strict=True):
        model = brute_force.fit(train, penalties)
        squared_errors = np.array([model.miss(app) ** 2 for app in holdout])
        low, high = np.quantile(
            np.sqrt(squared_errors[resamples].mean(axis=1)), [0.025, 0.975]
        )
        assert (row.n, row.rmse) == (
            len(holdout),
            pytest.approx(model.rmse(holdout), abs=1e-12),
        )
        assert (row.rmse_low, row.rmse_high) == pytest.approx(
            (low, high), abs=(high - low) / 10
        )


@pytest.mark.job(judging.rmse_bootstrap_interval, "sf0.001")
def test_bootstrap_intervals_are_deterministic_regardless_of_partitioning(
    spark, run, many_tasks
):
    rerun_df = judging.rmse_bootstrap_interval(spark, run.data_dir)
    expected_bounds = [(row.step, row.rmse_low, row.rmse_high) for row in run.rows]
    assert_same_rows(
        rerun_df.select("step", "rmse_low", "rmse_high"), expected_bounds, tolerance=0
    )


@pytest.mark.filterwarnings("ignore:overflow")
def test_joint_fit_raises_when_it_cannot_converge(frame):
    df = frame([("a", 1e200), ("b", -1e200)], "shelf string, rating double")
    with pytest.raises(FitStalledError):
        fit_jointly(
            checkpoint(aggregate_to_cells(df, ["shelf"], "rating")), {"shelf": 10}
        )


def test_bootstrap_intervals_are_accurate_with_many_rows_per_bag(frame):
    values = np.random.default_rng(2).exponential(size=20 * NUM_BAGS)
    df = frame(enumerate(values.tolist()), "id bigint, value double")
    (interval,) = bootstrap_means(df, [F.col("value")], "id", seed=1).collect()
    mean = values.mean()
    margin = 1.96 * values.std() / np.sqrt(len(values))
    assert (interval.n, interval.mean) == (len(values), pytest.approx(mean))
    expected = pytest.approx((mean - margin, mean + margin), abs=margin / 10)
    assert (interval.low, interval.high) == expected
