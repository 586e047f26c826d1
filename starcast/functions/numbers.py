"""Expressions for parsing numbers from dirty text.

Spark's casts are too lenient for a data audit: they accept ``7d`` and ``4f`` as numbers. Every
conversion here therefore validates its input with a regex and returns null if it does not match.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from starcast.functions.text import matches, replace_chars

# Use ``\z`` rather than ``$``, which would also match before a trailing line break.
DECIMAL_PATTERN = r"^ *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
INTEGER_PATTERN = r"^ *[+-]?[0-9]{1,18} *\z"

# Punctuation to strip from an install count such as "10,000+".
COUNT_PUNCTUATION = "+/,"


def is_decimal(text: Column) -> Column:
    """Check whether the text is a decimal number, ignoring surrounding spaces. False for null."""
    return matches(text, DECIMAL_PATTERN)


def to_decimal(text: Column) -> Column:
    """Parse a decimal number or ``NaN`` as a double. Return null for anything else."""
    return F.when(
        text.rlike(DECIMAL_PATTERN) | (text == "NaN"), text.try_cast("double")
    )


def to_whole_number(text: Column) -> Column:
    """Parse an integer of at most 18 digits as a bigint. Return null for anything else."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def to_install_count(text: Column) -> Column:
    """Parse an install tier as a bigint: ``10,000+`` returns 10000 and ``10K+`` returns null."""
    return to_whole_number(replace_chars(text, COUNT_PUNCTUATION, ""))


def is_missing(number: Column) -> Column:
    """Check whether a floating-point value is null or NaN."""
    return number.isNull() | F.isnan(number)


def is_finite(number: Column) -> Column:
    """Check that a value is not null, NaN or infinite. Spark orders NaN above infinity."""
    value = number.cast("double")
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def digit_count(number: Column) -> Column:
    """Return the number of digits in a count (its order of magnitude), or null if negative."""
    return F.when(number >= 0, F.length(number.cast("string")))


def to_sortable_string(number: Column) -> Column:
    """Encode an integer as 17 hex digits that preserve numeric sort order, with nulls first."""
    hex_digits = F.lpad(F.hex(number.cast("bigint").bitwiseXOR(-(2**63))), 16, "0")
    return F.coalesce(F.concat(F.lit("1"), hex_digits), F.lit("0" * 17))
