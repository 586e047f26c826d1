"""Expressions that turn named conditions and named columns into labelled values."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if there is none."""
    return F.coalesce(*_labels(conditions))


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the names of all true conditions as an array, in the given order."""
    return F.array_compact(F.array(*_labels(conditions)))


def unpivot_columns(
    columns: Mapping[str, Column], label_col: str, value_col: str
) -> Column:
    """Return a generator for ``select`` that emits one ``(label_col, value_col)`` row per entry."""
    stack_args = [
        arg for name, column in columns.items() for arg in (F.lit(name), column)
    ]
    return F.stack(F.lit(len(columns)), *stack_args).alias(label_col, value_col)


def cast_to_strings(columns: Iterable[str]) -> dict[str, Column]:
    """Cast each named column to string, so that columns of different types can be unpivoted."""
    return {name: F.col(name).cast("string") for name in columns}


def _labels(conditions: Mapping[str, Column]) -> list[Column]:
    return [F.when(condition, name) for name, condition in conditions.items()]
