"""Tests comparing job output for 13 synthetic apps with hand-computed results.

The rating quartiles are 2, 3 and 4, and the seeded split samples one app per stratum: IDs 12, 3, 8
and 9. The nine training apps have a mean rating of 3. At each stage, the two main levels have equal
and opposite effects:

    level       train sum, n    holdout mean    penalty    tuned effect    refitted effect
    GAME        4, 4            1/2             4          1/2             1/6
    1,000+      3, 4            1               0          3/4             1
    Fun         3/4, 1          1/4             2          1/4             1/9

The effects of NEWS, 500+ and Other are 0. NEWS and 500+ appear only in the training set.
"""

import math
from math import sqrt

import pytest

from starcast.plans import all_jobs, auditing
from starcast.session import run_concurrently
from tests.odd_tables import make_listing, write_tables
from tests.support import assert_same_rows

COLUMNS = ("row_id", "category", "installs", "genres", "rating", "reviews", "app_type")
LISTINGS = [
    ("Ace", 1, "GAME", "1,000+", "Fun", 5.0, "10", "Paid"),
    ("Bolt", 2, "GAME", "1,000+", "Other", 4.0, "10", "Free"),
    ("Café", 4, "GAME", "1,000+", "Other", 4.0, "10", "Free"),
    ("Dart ", 5, "GAME", "10+", "Other", 3.0, "10", "Free"),
    ("2048", 6, "TOOLS", "1,000+", "Other", 3.0, "10", "Free"),
    ("File", 7, "TOOLS", "10+", "Other", 2.0, "10", "Free"),
    (None, 10, "TOOLS", "10+", "Other", 2.0, "10", "Free"),
    ("Hex", 11, "TOOLS", "10+", "Work", 1.0, "10", "Free"),
    ("Ink", 13, "NEWS", "500+", "Other", 3.0, "10", "Free"),
    ("Wand", 12, "GAME", "1,000+", "Fun", 4.5, "5", "Paid"),
    ("Xeno", 3, "GAME", "10+", "Other", 2.5, "7", "Free"),
    ("Yard", 8, "TOOLS", "1,000+", "Other", 3.5, "2.4M", "Free"),
    ("Zip", 9, "TOOLS", "10+", "Work", 1.5, "120", "Free"),
    # Rows dropped during cleaning: duplicates, unrated apps and a corrupt row.
    ("Ace", 20, "GAME", "1,000+", "Fun", 5.0, "10", "Paid"),
    ("Ace", 21, "GAME", "1,000+", None, 4.8, "10", "Paid"),
    ("Hex", 22, "TOOLS", "10+", "Work", 1.0, "10", "Free"),
    ("New", 0, "GAME", "10+", "Fun", math.nan, "0", "Free"),
    ("Odd", 23, "MAPS", "10+", "Fun", None, "0", "Free"),
    ("Bad", -1, "GAME", "Free", "Fun", 19.0, "3M", "0"),
]

PREDICTIONS = {
    **dict.fromkeys((1, 12), 77 / 18),
    **dict.fromkeys((2, 4), 25 / 6),
    **dict.fromkeys((3, 5), 13 / 6),
    **dict.fromkeys((6, 8), 23 / 6),
    **dict.fromkeys((7, 10), 11 / 6),
    **dict.fromkeys((9, 11), 31 / 18),
    13: None,
}
TUNED_RMSE = sqrt(1 / 32)
REFITTED_RMSE = sqrt((2 * (2 / 9) ** 2 + 2 * (1 / 3) ** 2) / 4)
PAID, FREE = 0.5 / 11, -0.5 / 18

# Job name -> (columns to compare, expected rows).
EXPECTED = {
    "best_penalties": (
        "factor lam rmse",
        [("category", 4.0, 1.0), ("installs", 0.0, 0.25), ("genres", 2.0, TUNED_RMSE)],
    ),
    "holdout_refit_effects": (
        "level_text n mu lam effect",
        [
            ("GAME", 2, 3.0, 4.0, 1 / 6),
            ("TOOLS", 2, 3.0, 4.0, -1 / 6),
            ("1000", 2, 3.0, 0.0, 1.0),
            ("10", 2, 3.0, 0.0, -1.0),
            ("Fun", 1, 3.0, 2.0, 1 / 9),
            ("Work", 1, 3.0, 2.0, -1 / 9),
            ("Other", 2, 3.0, 2.0, 0.0),
        ],
    ),
    "catalog_score": ("row_id pred", PREDICTIONS.items()),
    "holdout_scores": (
        "app b_category b_installs b_genres pred",
        [
            ("Wand", 1 / 6, 1.0, 1 / 9, 77 / 18),
            ("Xeno", 1 / 6, -1.0, 0.0, 13 / 6),
            ("Yard", -1 / 6, 1.0, 0.0, 23 / 6),
            ("Zip", -1 / 6, -1.0, -1 / 9, 31 / 18),
        ],
    ),
    "calibration_by_category": (
        "category p r diff",
        [("GAME", 29 / 9, 3.5, 5 / 18), ("TOOLS", 25 / 9, 2.5, -5 / 18)],
    ),
    "calibration_by_app": (
        "app r diff",
        [
            ("Wand", 4.5, 2 / 9),
            ("Xeno", 2.5, 1 / 3),
            ("Yard", 3.5, -1 / 3),
            ("Zip", 1.5, -2 / 9),
        ],
    ),
    "prediction_summary": (
        "place category n avg_ratings pred_ratings",
        [(1, "GAME", 6, 23 / 6, 191 / 54), (2, "TOOLS", 6, 13 / 6, 133 / 54)],
    ),
    "prediction_snapshot": (
        "place app",
        [
            *enumerate(["Ace", "Bolt", "Xeno", "Café", "Dart ", "Wand"], start=1),
            *enumerate(["2048", "File", "Yard", "Zip", None, "Hex"], start=7),
        ],
    ),
    "unscored_levels": (
        "factor level_text n n_only_cause",
        [("category", "NEWS", 1, 0), ("installs", "500", 1, 0)],
    ),
    "unrated_app_predictions": (
        "app pred",
        [("New", 3 + 1 / 2 - 3 / 4 + 1 / 4), ("Odd", None)],
    ),
    "category_recommendations": (
        "place row_id pred",
        [
            *zip(range(1, 7), (1, 12, 2, 4, 3, 5), (4.5, 4.5, 4.25, 4.25, 2.75, 2.75)),
            *zip(range(1, 7), (6, 8, 7, 10, 9, 11), (3.25, 3.25, 1.75, 1.75, 1.5, 1.5)),
            (1, 13, 3.0),
        ],
    ),
    "refit_leakage_check": (
        "fitted_on judged_on n n_scored rmse_scored rmse",
        [
            ("train", "train", 9, 9, sqrt(7 / 72), sqrt(7 / 72)),
            ("train", "holdout", 4, 4, TUNED_RMSE, TUNED_RMSE),
            (
                "holdout",
                "train",
                9,
                8,
                sqrt((2 * 13**2 + 4 * 3**2 + 2 * 15**2) / 8) / 18,
                None,
            ),
            ("holdout", "holdout", 4, 4, REFITTED_RMSE, REFITTED_RMSE),
        ],
    ),
    "calibration_coverage": (
        "model unit max_error n_within",
        [
            (model, unit, max_error, n_within)
            for model, unit, counts in [
                ("tuned", "app", (2, 2, 4, 4)),
                ("tuned", "category", (0, 2, 2, 2)),
                ("published", "app", (0, 0, 4, 4)),
                ("published", "category", (0, 0, 2, 2)),
            ]
            for max_error, n_within in zip((0.1, 0.2, 0.4, 1.0), counts)
        ],
    ),
    "error_by_review_band": (
        "review_digits n mean_error rmse n_over_one",
        [(1, 2, -0.125, TUNED_RMSE, 0), (3, 1, 0.0, 0.0, 0), (None, 1, 0.25, 0.25, 0)],
    ),
    "fourth_effect_screening": (
        "factor n_levels rmse",
        [
            ("app_type", 2, sqrt((PAID**2 + 3 * FREE**2 + 1 / 8) / 4)),
            *(
                (constant_factor, 1, TUNED_RMSE)
                for constant_factor in (
                    "content_rating",
                    "android_ver",
                    "price",
                    "app_size",
                )
            ),
            ("review_digits", 1, TUNED_RMSE),
        ],
    ),
    "split_balance": (
        "level_text n_train n_holdout holdout_share train_mean holdout_mean",
        [
            ("GAME", 4, 2, 1 / 3, 4.0, 3.5),
            ("TOOLS", 4, 2, 1 / 3, 2.0, 2.5),
            ("NEWS", 1, 0, 0.0, 3.0, None),
            ("1000", 4, 2, 1 / 3, 4.0, 4.0),
            ("10", 4, 2, 1 / 3, 2.0, 2.0),
            ("500", 1, 0, 0.0, 3.0, None),
            ("Fun", 1, 1, 0.5, 5.0, 4.5),
            ("Work", 1, 1, 0.5, 1.0, 1.5),
            ("Other", 7, 2, 2 / 9, 3.0, 3.0),
        ],
    ),
    "duplicate_conflicts": (
        "app n n_variants differing min_rating max_rating",
        [("Ace", 3, 2, ["rating", "genres"], 4.8, 5.0), ("Hex", 2, 1, [], 1.0, 1.0)],
    ),
    "review_ranking": (
        "row_id place_desc place_asc",
        [
            (row_id, rank, rank)
            for rank, row_id in enumerate((1, 2, 4, 5, 6, 7, 10, 11, 13), start=1)
        ],
    ),
    "irregular_app_names": (
        "row_id reason",
        [(4, "non_ascii"), (5, "spacing"), (6, "no_letter"), (10, "missing")],
    ),
}

# Effects and residuals within GAME (mean 4, all penalties 10). TOOLS has the opposite signs.
HIGH, LOW = 1 / 13, -1 / 11
WAND = 0.5 - HIGH - (1 - HIGH) / 11
XENO = -1.5 - LOW - (-2 * HIGH - 1 - LOW) / 13
EXPECTED["per_category_models"] = (
    "category n_train n_holdout mu own_rmse shared_rmse",
    [
        ("GAME", 4, 2, 4.0, sqrt((WAND**2 + XENO**2) / 2), TUNED_RMSE),
        ("TOOLS", 4, 2, 2.0, sqrt((WAND**2 + XENO**2) / 2), TUNED_RMSE),
        ("NEWS", 1, 0, 3.0, None, None),
    ],
)

# Main effects fitted on all 13 apps with penalties of 10: GAME 5/16, 1,000+ 43/128, Fun 47/256.
GAME_CELLS = [
    (1000, "Fun", 2 * (1.75 - 5 / 16 - 43 / 128 - 47 / 256) / 12, 10, "Work"),
    (1000, "Other", 2 * (1 - 5 / 16 - 43 / 128) / 12, 10, "Other"),
    (10, "Other", 2 * (-0.25 - 5 / 16 + 43 / 128) / 12, 1000, "Other"),
]
EXPECTED["interaction_effects"] = (
    "category installs genres effect",
    [
        *(("GAME", *cell[:3]) for cell in GAME_CELLS),
        *(
            ("TOOLS", *tools_levels, -effect)
            for _, _, effect, *tools_levels in GAME_CELLS
        ),
        ("NEWS", 500, "Other", 0.0),
    ],
)


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    rows = [
        make_listing(app, **dict(zip(COLUMNS, values))) for app, *values in LISTINGS
    ]
    return write_tables(tmp_path_factory.mktemp("worked"), app_listings=rows)


@pytest.fixture(scope="module")
def results(spark, data):
    def make_collect_task(name):
        return (
            lambda: all_jobs()[name](spark, data)
            .select(*EXPECTED[name][0].split())
            .collect()
        )

    return dict(
        zip(EXPECTED, run_concurrently(spark, map(make_collect_task, EXPECTED)))
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_expected_rows(results, name):
    assert_same_rows(results[name], EXPECTED[name][1])


def test_schema_profile_reports_rating_and_reviews_at_each_cleaning_stage(spark, data):
    profile_df = auditing.schema_profile(spark, data).where(
        "column_name IN ('rating', 'reviews')"
    )
    expected = [
        ("raw", "rating", "double", 19, 2, None, [19.0, math.nan, 5.0, 4.0]),
        ("raw", "reviews", "string", 19, 0, ["3M", "0", "10", "10"], None),
        ("checked", "rating", "double", 18, 2, None, [math.nan, 5.0, 4.0, 2.5]),
        ("checked", "reviews", "string", 18, 0, ["0", "10", "10", "7"], None),
        ("clean", "rating", "double", 13, 0, None, [5.0, 4.0, 2.5, 4.0]),
        ("clean", "reviews", "bigint", 13, 1, None, [10.0, 10.0, 7.0, 10.0]),
    ]
    assert_same_rows(profile_df, expected)
