"""Expressions for splitting CSV records into fields.

Spark's CSV parser is not safe for dirty exports: it fails the whole job on a line with too many
commas, corrupts neighbouring lines after some control characters, and cannot report a line's field
count. This module splits with a single regex instead, which still runs inside the JVM.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a comma, then captures a quoted field's contents or everything up to the next comma.
FIELD_PATTERN = r',(?:[ \t]*+")?((?<=")(?:[^"]++|"")*+|[^,]*+)'

# Complete fields, then an unclosed quoted field. A quote only opens at the start of a field.
_QUOTED_PREFIX_PATTERN = r'[ \t]*+"(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = rf'^(?:(?:{_QUOTED_PREFIX_PATTERN}"|(?![ \t]*+"))[^,]*+,)*+{_QUOTED_PREFIX_PATTERN}\z'

PADDING = " \t"

# Strings that represent a missing value.
MISSING_VALUES = ("", "NA")


def split_fields(line: Column) -> Column:
    """Split a line into any number of fields, stripping their enclosing quotes."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def has_unclosed_quote(line: Column) -> Column:
    """Check whether a record's first line ends inside a quoted field, making it multiline."""
    return line.rlike(_UNCLOSED_QUOTE_PATTERN)


def extract_field(fields: Column, index: int) -> Column:
    """Return the unescaped, trimmed field at ``index``, or null if there are too few fields."""
    unescaped = F.replace(F.get(fields, index), F.lit('""'), F.lit('"'))
    return F.btrim(unescaped, F.lit(PADDING))


def unless_missing(text: Column) -> Column:
    """Replace missing-value markers with null."""
    return F.when(~text.isin(*MISSING_VALUES), text)


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return F.btrim(line, F.lit(PADDING)) == ""
