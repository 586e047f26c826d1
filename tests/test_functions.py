"""Edge-case tests for column expressions."""

import csv
import io
import math
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starcast.functions import numbers
from starcast.functions.csv import extract_field, split_fields
from starcast.functions.labels import all_matching_labels, first_matching_label
from starcast.functions.text import words
from starcast.functions.time import utc_date
from tests.support import assert_same_rows, session_settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark, frame):
    def assert_expression(expression, expected, data_type="string"):
        input_df = frame(enumerate(expected), f"place int, value {data_type}")
        with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
            result_df = input_df.select("place", expression(F.col("value")))
            assert_same_rows(result_df, enumerate(expected.values()))

    return assert_expression


def test_decimal_parsing_is_stricter_than_cast(check):
    valid = {"4.5": 4.5, " 17 ": 17.0, "-.5e1": -5.0, "5.": 5.0, "1e999": math.inf}
    invalid = [
        "7d",
        "4f",
        "2.4M",
        "1,204",
        "",
        ".",
        "1\n",
        "\t1",
        "٣",
        "Infinity",
        "0x1",
        None,
    ]
    check(
        numbers.to_decimal,
        valid | dict.fromkeys(invalid) | {"NaN": math.nan, "nan": None},
    )
    check(
        numbers.is_decimal, {text: text in valid for text in [*valid, *invalid, "NaN"]}
    )


def test_whole_numbers_have_at_most_18_digits(check):
    valid = {"0042": 42, " +5 ": 5, "-1": -1, "9" * 18: 10**18 - 1}
    invalid = ["1" * 19, "4.0", "1e3", "1\n", "", None]
    check(numbers.to_whole_number, valid | dict.fromkeys(invalid))


def test_install_count_parsing_strips_punctuation(check):
    valid = {"10,000+": 10_000, "1/000+": 1000, ",000+": 0, " 5+": 5}
    check(
        numbers.to_install_count, valid | dict.fromkeys(["10K+", "1 000+", "+", None])
    )


def test_nan_is_missing_and_infinity_is_not_finite(check):
    check(
        numbers.is_missing,
        {None: True, math.nan: True, math.inf: False, 0.0: False},
        "double",
    )
    non_finite = dict.fromkeys([None, math.nan, math.inf, -math.inf], False)
    check(numbers.is_finite, non_finite | {1e308: True}, "double")


def test_digit_count(check):
    check(
        numbers.digit_count,
        {0: 1, 9: 1, 10: 2, 10**18 - 1: 18, -1: None, None: None},
        "bigint",
    )


def test_words_never_returns_an_empty_array(check):
    expected = {
        "Notes & Lists;Web 2.0": ["Notes", "Lists", "Web", "2.0"],
        ";Cafés_": ["", "Cafés", ""],
        "": [""],
        None: [None],
    }
    check(words, expected)


def test_utc_date_ignores_session_time_zone(check):
    expected = {
        datetime(2025, 3, 3, 23, 59, 59, 999_999, UTC): date(2025, 3, 3),
        datetime(2025, 3, 4, tzinfo=UTC): date(2025, 3, 4),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC): date(1969, 12, 31),
        None: None,
    }
    check(utc_date, expected, "timestamp")


def test_labels_follow_condition_order(check):
    def conditions(value):
        return {"even": value % 2 == 0, "large": value > 5}

    check(
        lambda value: first_matching_label(conditions(value)),
        {8: "even", 7: "large", 1: None},
        "int",
    )
    check(
        lambda value: all_matching_labels(conditions(value)),
        {8: ["even", "large"], None: []},
        "int",
    )


_FIELDS = st.lists(st.text('ab ,"\\\t#\x00\ufeffé', max_size=5), min_size=3, max_size=5)
_QUOTING = st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])


@settings(max_examples=25, deadline=None, derandomize=True, database=None)
@given(st.lists(_FIELDS, min_size=10, max_size=30), _QUOTING)
def test_csv_fields_round_trip(frame, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="\n").writerows(records)
    lines_df = frame(
        enumerate(buffer.getvalue().split("\n")[:-1]), "place int, line string"
    )
    fields = split_fields(F.col("line"))
    parsed_df = lines_df.select(
        "place", F.size(fields), *(extract_field(fields, i) for i in range(3))
    )
    expected = [
        (index, len(record), *(field.strip(" \t") for field in record[:3]))
        for index, record in enumerate(records)
    ]
    assert_same_rows(parsed_df, expected)


def test_csv_handles_padded_unclosed_and_very_long_quoted_fields(check):
    expected = {
        'a, "b,c"\t,d': "b,c",
        'a,"b,c': "b,c",
        'a,b"c,d': 'b"c',
        'a,"' + 'x""' * 50_000 + '"': 'x"' * 50_000,
        "a": None,
    }
    check(lambda line: extract_field(split_fields(line), 1), expected)
