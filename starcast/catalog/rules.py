"""Data quality rules for raw listings. Every predicate evaluates to true or false, never null."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from starcast.functions.numbers import is_decimal, is_finite, is_missing
from starcast.functions.text import matches

# Patterns that indicate a defect. The range A-z also matches [, \, ], ^, _ and the backtick.
TYPE_NAN = "NaN"
INSTALLS_TEXT_PATTERN = "^[a-z,A-Z]"
SIZE_TEXT_PATTERN = "^[A-z]"

MAX_RATING = 5


def corruption_checks() -> dict[str, Column]:
    """Return the checks for corrupt rows, such as those with values shifted one column left."""
    return {
        "type_nan": F.isnotnull("app_type") & F.col("app_type").contains(TYPE_NAN),
        "installs_text": matches(F.col("installs"), INSTALLS_TEXT_PATTERN),
    }


def quality_checks() -> dict[str, Column]:
    """Return all data quality checks counted by the audit."""
    return {
        "rating_missing": is_missing(F.col("rating")),
        "reviews_not_numeric": ~is_decimal(F.col("reviews")),
        "size_text": matches(F.col("app_size"), SIZE_TEXT_PATTERN),
        **corruption_checks(),
    }


def drop_reasons() -> dict[str, Column]:
    """Return the conditions that exclude a row from modelling, in order of precedence."""
    return {**corruption_checks(), "unrated": ~has_rating()}


def is_corrupt() -> Column:
    """Check whether a row matches any corruption check."""
    return reduce(or_, corruption_checks().values())


def has_rating() -> Column:
    """Check whether a row's rating is a finite number. Out-of-range ratings are accepted."""
    return is_finite(F.col("rating"))


def is_rated() -> Column:
    """Check whether a row is valid for modelling: it has a rating and is not corrupt."""
    return ~is_corrupt() & has_rating()
