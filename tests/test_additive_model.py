"""Tests for fitting and tuning the additive model, on a dataset small enough to verify by hand."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starcast.models.additive import AdditiveModel, fit
from starcast.models.evaluation import error_summary, stage_errors
from starcast.models.tuning import PenaltyGrid, Tuning, tune
from starcast.operators.cells import aggregate_to_cells
from starcast.operators.joins import BROADCAST_LIMIT_SETTING
from starcast.schema import FACTORS
from starcast.sources.scratch import checkpoint
from tests import brute_force
from tests.support import assert_same_rows, get_physical_plan, session_settings

SCHEMA = "held boolean, category string, installs bigint, genres string, rating double"
EXAMPLE = [
    (False, "A", 100, "x", 5.0),
    (False, "A", 100, "y", 4.0),
    (False, "A", 1000, "x", 4.5),
    (False, "A", 1000, "y", 4.5),
    (False, "B", 100, "x", 3.0),
    (False, "B", 1000, "y", 4.0),
    (False, "B", 1000, "x", 4.5),
    (False, "C", 100, "y", 2.5),
    (True, "A", 100, "x", 4.5),
    (True, "A", 1000, "y", 4.0),
    (True, "B", 1000, "x", 4.5),
    (True, "C", 100, "y", 3.5),
]


@pytest.fixture(scope="module")
def cells_of(frame):
    return lambda rows: checkpoint(
        aggregate_to_cells(frame(rows, SCHEMA), ["held", *FACTORS], "rating")
    )


@pytest.fixture(scope="module")
def cells(cells_of):
    return cells_of(EXAMPLE)


@pytest.fixture(scope="module")
def plain(cells):
    return fit(cells.where("NOT held"), dict.fromkeys(FACTORS, 0))


@pytest.fixture(scope="module")
def tuning(cells):
    return tune(cells, FACTORS)


def test_effects_are_fitted_sequentially_on_residuals(plain, cells):
    expected = [
        ("category", "A", 4, 1 / 2),
        ("category", "B", 3, -1 / 6),
        ("category", "C", 1, -3 / 2),
        ("installs", "100", 4, -5 / 24),
        ("installs", "1000", 4, 5 / 24),
        ("genres", "x", 4, 1 / 12),
        ("genres", "y", 4, -1 / 12),
    ]
    assert plain.mu == 4
    assert_same_rows(plain.effects().drop("mu", "lam"), expected)
    errors = stage_errors(plain, cells.where("held"))[()]
    assert errors == pytest.approx([0.433013, 0.650854, 0.744190, 0.744190], abs=1e-6)


def test_tuning_finds_expected_penalties(cells, any_size):
    penalties, errors = zip(*(sweep.best() for sweep in tune(cells, FACTORS).sweeps))
    assert penalties == (3, 37.75, 0)
    assert errors == pytest.approx([0.347654, 0.346085, 0.227673], abs=1e-6)


def test_closed_form_curve_matches_refitting_at_every_penalty(frame, tuning):
    rows = [row.asDict() for row in frame(EXAMPLE, SCHEMA).collect()]
    refitted = brute_force.fit(
        rows[:8], {"category": 3, "installs": brute_force.PENALTY_GRID}
    )
    np.testing.assert_allclose(
        tuning.sweeps[1].errors[()], refitted.rmse(rows[8:]), rtol=1e-14
    )


def test_spark_job_count_is_independent_of_grid_size(spark, cells):
    def count_tuning_jobs(step):
        spark.sparkContext.setJobGroup(f"step {step}", "tuning")
        tune(cells, ["category"], PenaltyGrid(step=step))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"step {step}"))

    assert 0 < count_tuning_jobs(0.05) == count_tuning_jobs(200)


def test_tuning_breaks_ties_by_smallest_penalty(cells_of):
    rows = [(n % 10 == 0, f"c{n % 7}", 100, f"g{n % 3}", 4.1) for n in range(3000)]
    best_results = [sweep.best() for sweep in tune(cells_of(rows), FACTORS).sweeps]
    assert_same_rows(best_results, [(0.0, 0.0)] * 3)


def test_single_level_factor_gets_zero_penalty(cells_of):
    rows = [
        (n % 10 == 0, "only", 100, "only", 1 + n * n % 41 / 10) for n in range(3000)
    ]
    assert set(tune(cells_of(rows), FACTORS).model.penalties.values()) == {0}


def test_perfect_fit_has_zero_error(cells_of):
    rows = [(n % 10 == 0, f"c{n % 7}", 100, "x", 3.3 + n % 7 / 10) for n in range(500)]
    assert_same_rows(
        [tune(cells_of(rows), ["category"]).sweeps[0].best()], [(0.0, 0.0)], 1e-12
    )


def test_unseen_level_yields_null_prediction_and_null_overall_error(plain, cells_of):
    unseen_df = cells_of([(True, "A", 100, "x", 4.0), (True, "A", 100, "new", 4.0)])
    assert_same_rows(
        plain.predict(unseen_df).select("genres", "pred"), [("x", 4.375), ("new", None)]
    )
    assert_same_rows(
        plain.predict(unseen_df).agg(*error_summary()), [(2, 1, 0.375, None)]
    )
    fallback_df = plain.predict(unseen_df.where(F.col("genres") == "new"), unknown=0.0)
    assert fallback_df.first().pred == pytest.approx(4.5 - 5 / 24)


def test_scoring_shuffles_only_rows_with_rare_levels(spark, frame, cells_of):
    genres = [None] * 300 + ["common"] * 400 + [f"rare {n}" for n in range(200)]
    train_rows = [
        (False, f"c{n % 2}", 100, level, n % 5 + 1.0) for n, level in enumerate(genres)
    ]
    df = frame([*train_rows, (False, "c0", 100, "unseen", 1.0)], SCHEMA)
    penalties = {"category": 1, "genres": 1}
    expected = fit(cells_of(train_rows), penalties).score(df).collect()
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "2000"}):
        model = fit(cells_of(train_rows), penalties)
        common_levels_df = model.terms[1].common_effects.table.select("level_text")
        assert_same_rows(common_levels_df, [(None,), ("common",)])
        assert get_physical_plan(model.score(df)).count("SortMergeJoin") == 1
        assert_same_rows(model.score(df), expected)


def test_model_save_load_round_trip(spark, tuning, cells, output):
    tuning.model.save(output.table("model"))
    loaded = AdditiveModel.load(output.table("model"))
    assert list(loaded.penalties.items()) == list(tuning.model.penalties.items())
    assert_same_rows(loaded.score(cells), tuning.model.score(cells).collect())
    assert (
        Tuning.restore(loaded, tuning.curves(spark), PenaltyGrid()).sweeps
        == tuning.sweeps
    )


def test_rejects_invalid_penalties(cells):
    with pytest.raises(ValueError, match="negative"):
        fit(cells, {"category": -1})
    with pytest.raises(ValueError, match="positive step"):
        PenaltyGrid(step=0)
