"""Test local regression and spline smoothers against exact arithmetic and known curves."""

from collections import Counter

import numpy as np
import pytest

from starcast.operators import local_regression as local_regression_module
from starcast.operators.curves import t_quantile
from starcast.operators.local_regression import local_regression
from starcast.operators.spline import _refine_knots, penalised_spline
from starcast.plans import reporting
from tests import brute_force
from tests.support import get_sample_data_dir, fetch_sql_records

SCHEMA = "x double, y double"
_RNG = np.random.default_rng(3)
_COUNTS = np.floor(10 ** _RNG.uniform(0, 6, 60)).tolist()

EDGE_CASE_X_VALUES = {
    "heavy tail": _COUNTS,
    "one value in a third of the rows": _COUNTS + [100.0] * 30,
    "one value in most rows": _COUNTS[:10] + [100.0] * 80,
    "decades": [10.0**power for power in range(10)],
    "a far outlier": _COUNTS + [1e18],
    "ties at the edge": [float(x) for x in range(9)] * 2,
    "three values": [1.0, 2.0, 3.0] * 5,
    "one point": [5.0],
}


def assert_exact_curve(curve, points):
    expected = [brute_force.fit_local_quadratic(points, row[1]) for row in curve]
    scale = max((abs(value) for value in expected if value is not None), default=0)
    assert [row.fit for row in curve] == pytest.approx(expected, abs=1e-7 * scale)


def generate_noisy_sine(size, noise_std=0.3):
    rng = np.random.default_rng(5)
    x = rng.uniform(0, 6, size)
    return list(zip(x.tolist(), (np.sin(x) + rng.normal(0, noise_std, size)).tolist()))


@pytest.mark.parametrize("name", EDGE_CASE_X_VALUES)
def test_local_regression_is_exact(frame, name):
    noise = np.random.default_rng(4).uniform(1, 3, len(EDGE_CASE_X_VALUES[name]))
    points = [
        (x, float(np.sqrt(x) * factor))
        for x, factor in zip(EDGE_CASE_X_VALUES[name], noise)
    ]
    df = frame([*points, (None, 1.0), (1.0, None)], SCHEMA)
    curve_df = local_regression(df, "x", "y", points=17)
    assert curve_df.count() == 17
    assert_exact_curve(curve_df.collect(), points)
    assert curve_df.where(
        "fit IS NOT NULL AND (band_low <= band_high) IS NOT TRUE"
    ).isEmpty()


def test_local_regression_is_exact_across_tasks_and_rank_windows(
    frame, many_tasks, monkeypatch
):
    monkeypatch.setattr(local_regression_module, "_RANKS_PER_WINDOW", 7)
    points = [
        (x, x % 7) for x in EDGE_CASE_X_VALUES["one value in a third of the rows"]
    ]
    assert_exact_curve(
        local_regression(frame(points, SCHEMA), "x", "y").collect(), points
    )


def test_local_regression_confidence_band_matches_weighted_least_squares(frame):
    points = generate_noisy_sine(200) * 2
    x, y = np.array(points).T
    for row in local_regression(frame(points, SCHEMA), "x", "y", points=5).collect():
        distance = abs(x - row.x) / np.sort(abs(x - row.x))[299]
        w = np.clip(1 - distance**3, 0, None) ** 3
        design = np.vander(x - row.x, 3, increasing=True)
        weighted_pinv = np.linalg.solve(design.T * w @ design, design.T * w)
        variance = (
            w
            @ (y - design @ weighted_pinv @ y) ** 2
            / (w.sum() - np.trace(weighted_pinv * w @ design))
        )
        margin = t_quantile(np.sum(w > 0) - 3) * np.sqrt(
            variance * weighted_pinv[0] @ weighted_pinv[0]
        )
        assert (row.band_low, row.band_high) == pytest.approx(
            (row.fit - margin, row.fit + margin)
        )


def test_t_quantiles_match_reference_values():
    expected = [12.706, 4.303, 3.182, 2.228, 1.96]
    assert t_quantile([1, 2, 3, 10, 1e9]) == pytest.approx(expected, 2e-3)
    assert np.isnan(t_quantile(0))


def test_install_tier_trend_uses_only_common_tiers(spark):
    data_dir = get_sample_data_dir("sf0.01")
    tier_counts = Counter(
        app["installs"] for app in fetch_sql_records("catalog_clean", data_dir)
    )
    points = [
        (tier, n) for tier, n in tier_counts.items() if tier is not None and n > 100
    ]
    curve = reporting.install_tier_trend(spark, data_dir).collect()
    assert [row.installs for row in curve] == list(
        np.linspace(min(points)[0], max(points)[0], 80)
    )
    assert_exact_curve(curve, points)


def test_reviews_installs_trend_includes_every_app(spark, odd_data):
    pairs = [
        (app["reviews"], app["installs"])
        for app in fetch_sql_records("catalog_clean", odd_data)
    ]
    curve = reporting.reviews_installs_trend(spark, odd_data).collect()
    assert [row.point_no for row in curve] == list(range(1, 81))
    assert_exact_curve(curve[::6], [pair for pair in pairs if None not in pair])


def test_spline_recovers_sine_within_confidence_band(frame, any_size):
    curve = penalised_spline(
        frame(generate_noisy_sine(3000), SCHEMA), "x", "y"
    ).collect()
    assert max(abs(row.fit - np.sin(row.x)) for row in curve) < 0.08
    assert (
        np.mean([row.band_low < np.sin(row.x) < row.band_high for row in curve]) > 0.85
    )
    assert np.median([row.band_high - row.band_low for row in curve]) < 0.1
    assert curve[0].degrees_of_freedom > 5


def test_spline_does_not_overfit_linear_data(frame):
    points = [(x, 2 * x + y - np.sin(x)) for x, y in generate_noisy_sine(3000)]
    curve = penalised_spline(frame(points, SCHEMA), "x", "y").collect()
    assert curve[0].degrees_of_freedom < 4
    assert max(abs(row.fit - 2 * row.x) for row in curve) < 0.05


def test_spline_fits_long_noisy_tail_with_wider_confidence_band(frame):
    rng = np.random.default_rng(6)
    x = np.floor(rng.lognormal(6, 3, 20_000))
    y = 1e6 * np.tanh(x / 1e6) * rng.uniform(0.7, 1.3, len(x))
    first, *tail = penalised_spline(frame(zip(x, y), SCHEMA), "x", "y").collect()
    assert [row.fit for row in tail] == pytest.approx(
        [1e6 * np.tanh(row.x / 1e6) for row in tail], rel=0.35
    )
    assert all(
        row.band_high - row.fit > 20 * (first.band_high - first.fit) for row in tail
    )


@pytest.mark.parametrize(
    "name", [name for name in EDGE_CASE_X_VALUES if name != "one point"]
)
def test_spline_reproduces_a_line_on_edge_case_x_values(frame, name):
    points = [(x, 3 * x + 1) for x in EDGE_CASE_X_VALUES[name]]
    curve = penalised_spline(frame(points, SCHEMA), "x", "y").collect()
    expected = [3 * row.x + 1 for row in curve]
    assert [row.fit for row in curve] == pytest.approx(
        expected, abs=1e-4 * max(expected)
    )


@pytest.mark.parametrize("smoother", [local_regression, penalised_spline])
def test_insufficient_data_produces_no_fit(frame, smoother):
    assert smoother(frame([], SCHEMA), "x", "y").collect() == []
    curve = smoother(frame([(1.0, 2.0), (1.0, 3.0)], SCHEMA), "x", "y").collect()
    assert {(row.x, row.fit, row.band_low) for row in curve} == {(1.0, None, None)}


def test_reviews_installs_spline_outperforms_mean_baseline(spark):
    clean_apps = fetch_sql_records("catalog_clean", get_sample_data_dir())
    pairs = [(app["reviews"], app["installs"]) for app in clean_apps]
    x, y = np.array([pair for pair in pairs if None not in pair], float).T
    curve = reporting.reviews_installs_spline(spark, get_sample_data_dir()).toPandas()
    assert np.mean((y - np.interp(x, curve.reviews, curve.fit)) ** 2) < 0.6 * y.var()
    assert (curve.band_low < curve.fit).all() and (curve.fit < curve.band_high).all()


def test_refine_knots_bounds_adjacent_width_ratio_in_extreme_tails():
    widths = np.diff(_refine_knots(np.array([-1e18, 0, 1, 2, 1e18])))
    assert len(widths) > 100
    assert np.all(np.maximum(widths[1:] / widths[:-1], widths[:-1] / widths[1:]) <= 3)
