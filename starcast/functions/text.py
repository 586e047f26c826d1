"""Expressions for regex matching, character replacement, word splitting and name normalisation."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Anything but letters, numbers and the full stop separates words, so "Web 2.0" is two words.
WORD_SEPARATOR = r"[^\p{L}\p{N}.]+"


def matches(text: Column, pattern: str) -> Column:
    """Whether the pattern occurs in the text. Null matches nothing, so negating this is safe."""
    return text.isNotNull() & text.rlike(pattern)


def replace_chars(text: Column, characters: str, replacement: str) -> Column:
    """Replace each of a small set of characters. Unlike a regex, this avoids decoding the text."""
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(replacement))
    return text


def words(text: Column, separator: str = WORD_SEPARATOR) -> Column:
    """Split text into words. The array is never empty, so exploding it drops no rows.

    A leading or trailing separator produces an empty string, and null produces one null element.
    """
    return F.coalesce(F.split(text, separator), F.array(F.lit(None).cast("string")))


def normalise_name(name: Column) -> Column:
    """Normalise a name so that variants differing only in case, spacing or Unicode form match.

    Removes zero-width spaces, trims and collapses whitespace, then applies Unicode canonical
    caseless matching. Only non-ASCII names are sent to the Python UDF for that last step.
    """

    @F.pandas_udf("string")
    def casefold_names(names: pd.Series) -> pd.Series:
        return (
            names.astype("string")
            .str.normalize("NFD")
            .str.casefold()
            .str.normalize("NFC")
        )

    without_zero_width = F.replace(name, F.lit("\N{ZERO WIDTH SPACE}"), F.lit(""))
    trimmed = F.trim(F.regexp_replace(without_zero_width, r"(?U)\s+", " "))
    non_ascii = F.when(F.octet_length(trimmed) > F.char_length(trimmed), trimmed)
    return F.coalesce(casefold_names(non_ascii), F.lower(trimmed))
