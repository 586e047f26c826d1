"""Tests comparing audits, counts and rankings of 20 synthetic listings with hand-computed results.

Cleaning keeps IDs 1 to 12. Each has a unique genres value, so every sampled holdout row is moved
back to the training set and the rankings cover all 12 rows.
``～`` sorts before ``😀`` by code point, but not in UTF-16.
"""

import math

import pytest

from starcast.plans import all_jobs, profiling
from starcast.session import run_concurrently
from tests.odd_tables import make_listing, write_tables
from tests.support import assert_same_rows

COLUMNS = ("row_id", "category", "rating", "reviews", "installs", "genres")
LISTINGS = [
    ("b", 1, "GAME", 4.0, "9", "10+", "Art", {}),
    ("B", 2, "GAME", 4.0, "100", "1,000+", "art", {"app_size": None}),
    (None, 3, "game", 5.0, "2.4M", "10K+", None, {"app_size": None}),
    ("", 4, None, 5.5, " 100 ", "500+", "", {"app_size": ""}),
    ("～", 5, None, 0.0, "-1", None, "Art & Fun", {"app_size": ""}),
    ("😀", 6, "GAME", -1.0, "0", "1/000+", "Art;Art", {"app_type": None}),
    ("g", 7, "GAME", 4.0, None, "10+", ";Fun", {"app_type": "nan"}),
    ("h", 8, "TOOLS", 4.1, "0009", "10+", "Web 2.0", {"content_rating": None}),
    ("i", 9, "TOOLS", 4.1, "1e3", "", "Fun", {"android_ver": "NaN"}),
    ("j", 10, "TOOLS", 4.1, "+100", "5+", "Fun;", {"android_ver": None}),
    ("k", 11, "TOOLS", 1.0, "100", "10+", "Web", {"price": "$1"}),
    ("l", 12, "TOOLS", 1.0, "0", "10+", "Fun;Web", {"price": None}),
    # Duplicates, which are dropped during cleaning.
    ("", 13, "NEWS", 3.0, "7", "10+", "News", {}),
    ("", 14, "NEWS", 3.0, "7", "10+", "News", {}),
    (None, 15, "NEWS", 3.0, "7d", "10+", None, {}),
    ("😀", 16, "NEWS", 3.0, "7", "10+", "Art", {}),
    ("～", 17, "NEWS", 3.0, "4.5", "10+", "Art", {}),
    # Unrated and corrupt rows.
    ("b", 0, "NEWS", None, "", "10+", "Lost", {}),
    ("b", -1, "NEWS", math.nan, "NaN", "Free", "Lost", {"app_type": "xNaNx"}),
    ("B", 2**40, "NEWS", 2.0, "1,204", ",000+", "Lost", {}),
]
PICKS = [
    (0, "spot"),
    (3, "spot"),
    (3, "spot"),
    (3, "Spot"),
    (2**40, None),
    (99, "spot"),
]

# (value, count) pairs in frequency rank order.
SIZE_COUNTS = [("2M", 16), ("", 2), (None, 2)]
TYPE_COUNTS = [("Free", 17), ("nan", 1), ("xNaNx", 1), (None, 1)]
PRICE_COUNTS = [("0", 15), ("$1", 1), (None, 1)]
DUPLICATE_APP_COUNTS = [("", 3), ("～", 2), ("😀", 2), (None, 2)]
APP_COUNTS = [*DUPLICATE_APP_COUNTS, *((app, 1) for app in "Bbghijkl")]
SINGLETON_GENRES = [
    "",
    ";Fun",
    "Art & Fun",
    "Art;Art",
    "Fun",
    "Fun;",
    "Fun;Web",
    "Web",
    "Web 2.0",
]
GENRE_COUNTS = [
    ("Art", 3),
    ("News", 2),
    (None, 2),
    *((genre, 1) for genre in SINGLETON_GENRES),
    ("art", 1),
]
INSTALL_TIER_COUNTS = [
    ("10+", 10),
    *((tier, 1) for tier in ("", "1,000+", "1/000+", "10K+", "5+", "500+", None)),
]

RANKED_VALUE_COUNTS = {
    "app_size": SIZE_COUNTS,
    "app_type": TYPE_COUNTS,
    "price": PRICE_COUNTS,
    "genres": GENRE_COUNTS,
    "app": APP_COUNTS,
}
VALUE_COUNTS_BY_STAGE = {
    ("raw", "app_size"): SIZE_COUNTS,
    ("raw", "app_type"): TYPE_COUNTS,
    ("rated", "app_type"): [("Free", 15), ("nan", 1), (None, 1)],
    ("rated", "installs"): INSTALL_TIER_COUNTS,
    ("rated", "price"): PRICE_COUNTS,
    ("rated", "content_rating"): [("All", 16), (None, 1)],
    ("rated", "genres"): GENRE_COUNTS,
    ("rated", "app"): APP_COUNTS,
}

EXPECTED = {
    "most_reviewed_apps": (
        "place row_id reviews",
        [
            *[
                (1, 2, 100),
                (2, 4, 100),
                (3, 10, 100),
                (4, 11, 100),
                (5, 1, 9),
                (6, 8, 9),
            ],
            *[(7, 6, 0), (8, 12, 0), (9, 5, -1), (10, 3, None)],
        ],
    ),
    "least_reviewed_apps": (
        "place row_id reviews",
        [
            *[
                (1, 5, -1),
                (2, 6, 0),
                (3, 12, 0),
                (4, 1, 9),
                (5, 8, 9),
                (6, 2, 100),
                (7, 4, 100),
            ],
            *[(8, 10, 100), (9, 11, 100), (10, 3, None)],
        ],
    ),
    "review_ranking": (
        "row_id place_desc place_asc",
        [
            *[
                (2, 1, 6),
                (4, 2, 7),
                (10, 3, 8),
                (11, 4, 9),
                (1, 5, 4),
                (8, 6, 5),
                (6, 7, 2),
            ],
            *[(12, 8, 3), (5, 9, 1), (3, 10, 10), (7, 11, 11), (9, 12, 12)],
        ],
    ),
    "top_frequencies": (
        "column_name place value_text n",
        [
            (column, rank, *row)
            for column in RANKED_VALUE_COUNTS
            for rank, row in enumerate(RANKED_VALUE_COUNTS[column], 1)
        ],
    ),
    "value_counts": (
        "stage column_name value_text n",
        [
            (*stage_and_column, *row)
            for stage_and_column, rows in VALUE_COUNTS_BY_STAGE.items()
            for row in rows
        ],
    ),
    "duplicate_apps": (
        "app n place",
        [("", 3, 1), ("～", 2, 2), ("😀", 2, 3), (None, 2, 4)],
    ),
    "non_numeric_review_rows": (
        "row_id reviews",
        [(3, "2.4M"), (7, None), (15, "7d"), (0, ""), (-1, "NaN"), (2**40, "1,204")],
    ),
    "suspect_rows": (
        "rule_name row_id app installs",
        [
            ("rating_nan", -1, "b", "Free"),
            ("type_nan", -1, "b", "Free"),
            ("installs_text", -1, "b", "Free"),
            ("installs_text", 2**40, "B", ",000+"),
        ],
    ),
    "rows_by_index": (
        "row_id picked",
        [
            (0, True),
            (3, True),
            (2**40, True),
            *((row_id, False) for row_id in (-1, 1, 2, *range(4, 18))),
        ],
    ),
    "distinct_summary": (
        "label total",
        [
            ("Distinct App", 12),
            ("Distinct Category", 4),
            ("Distinct Content Rating", 2),
            ("Distinct Android Version", 3),
            ("Distinct Genres", 12),
        ],
    ),
    "genre_word_rows": (
        "row_id word_no word",
        [
            *[
                (1, 1, "Art"),
                (2, 1, "art"),
                (3, 1, None),
                (4, 1, ""),
                (5, 1, "Art"),
                (5, 2, "Fun"),
            ],
            *[(6, 1, "Art"), (6, 2, "Art"), (7, 1, ""), (7, 2, "Fun"), (8, 1, "Web")],
            *[
                (8, 2, "2.0"),
                (9, 1, "Fun"),
                (10, 1, "Fun"),
                (10, 2, ""),
                (11, 1, "Web"),
            ],
            *[(12, 1, "Fun"), (12, 2, "Web")],
        ],
    ),
    "genre_word_counts": (
        "word n_rated n_clean",
        [
            *[
                ("Art", 6, 4),
                ("art", 1, 1),
                ("Fun", 5, 5),
                ("Web", 3, 3),
                ("2.0", 1, 1),
            ],
            *[("News", 2, 0), ("", 3, 3), (None, 2, 1)],
        ],
    ),
    "rating_distribution": (
        "rating n",
        [(-1.0, 1), (0.0, 1), (1.0, 2), (4.0, 3), (4.1, 3), (5.0, 1)],
    ),
    "category_install_range": (
        "category n min_installs max_installs",
        [
            ("GAME", 4, 10, 1000),
            ("game", 1, None, None),
            (None, 2, 500, 500),
            ("TOOLS", 5, 5, 10),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    rows = [
        make_listing(app, **dict(zip(COLUMNS, values)), **overrides)
        for app, *values, overrides in LISTINGS
    ]
    row_picks = [{"row_id": row_id, "list_name": name} for row_id, name in PICKS]
    data_dir = write_tables(
        tmp_path_factory.mktemp("worked"), app_listings=rows, row_picks=row_picks
    )

    def make_collect_task(name):
        return (
            lambda: all_jobs()[name](spark, data_dir)
            .select(*EXPECTED[name][0].split())
            .collect()
        )

    return dict(
        zip(EXPECTED, run_concurrently(spark, map(make_collect_task, EXPECTED)))
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_expected_rows(results, name):
    assert_same_rows(results[name], EXPECTED[name][1])


def test_top_20_cutoff_and_popular_word_threshold_boundaries(spark, tmp_path):
    prices = [None, "😀", "～", *"abcdefghijklmnopqr", *["0"] * 230]
    rows = [
        make_listing(
            f"App {row_id}",
            row_id=row_id,
            price=price,
            genres="Art;Fun" if row_id else "Art",
        )
        for row_id, price in enumerate(prices)
    ]
    data_dir = write_tables(tmp_path, app_listings=rows)
    last_ranks_df = profiling.top_frequencies(spark, data_dir).where(
        "column_name = 'price' AND place > 18"
    )
    assert_same_rows(last_ranks_df, [("price", 19, "r", 1), ("price", 20, "～", 1)])
    expected_word_counts = [("Art", 251, 251, True), ("Fun", 250, 250, False)]
    assert_same_rows(profiling.genre_word_counts(spark, data_dir), expected_word_counts)
