"""Tests for app lookup and name variant detection. All app names are synthetic."""

from starcast.catalog.cleaning import clean
from starcast.catalog.duplicates import find_name_variants, rows_of_app
from tests.odd_tables import make_listing
from tests.support import assert_same_rows, get_physical_plan, session_settings


def make_numbered_listings(*names):
    return [
        make_listing(name, row_id=n, rating=float(n))
        for n, name in enumerate(names, start=1)
    ]


def test_groups_names_differing_in_case_whitespace_or_unicode_form(
    input_table, any_size
):
    variants = ["Caf\u00e9 Map", "CAF\u00c9 MAP", " cafe\u0301\u00a0 map\t"]
    distinct_names = [
        "Cafe Map",
        "Caf\u00e9Map",
        "Caf\u00e9 Map 2",
        "Fun \U0001f600",
        "Fun \U0001f601",
    ]
    listings_df = input_table(
        "app_listings",
        make_numbered_listings(*variants, *distinct_names, "", " ", None, None),
    )
    expected = [(1, variants[0], 3, 1.0, 3.0), (9, "", 2, 9.0, 10.0)]
    assert_same_rows(find_name_variants(clean(listings_df)), expected)


def test_lookup_defaults_to_most_frequent_non_null_app_with_ties_broken_by_name(
    input_table,
):
    listings_df = input_table(
        "app_listings", make_numbered_listings(None, None, None, "a", "a", "B", "B")
    )
    assert_same_rows(rows_of_app(listings_df).select("row_id"), [(6,), (7,)])
    assert_same_rows(rows_of_app(listings_df, "a").select("row_id"), [(4,), (5,)])
    assert rows_of_app(listings_df.where("app IS NULL")).collect() == []


def test_lookup_filters_are_pushed_down_to_scan(spark, odd_data):
    listings_df = spark.read.parquet(f"{odd_data}/app_listings.parquet")
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(rows_of_app(listings_df, "Promoted"))
    assert "EqualTo(app,Promoted)" in plan
    assert "IsNotNull(rating)" in plan


def test_names_with_different_letters_or_digits_are_not_variants(input_table):
    distinct_names = [
        "びょういん",
        "びよういん",
        "あめ",
        "アメ",
        "3",
        "٣",
        "kil",
        "kıl",
    ]
    variants = ["Straße", "STRASSE", "strasse\N{ZERO WIDTH SPACE}"]
    listings_df = input_table(
        "app_listings", make_numbered_listings(*variants, *distinct_names)
    )
    assert_same_rows(
        find_name_variants(clean(listings_df)), [(1, "Straße", 3, 1.0, 3.0)]
    )
