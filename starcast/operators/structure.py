"""Column profiling: data types, row and missing counts, and preview values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, NumericType

from starcast.functions.numbers import is_missing
from starcast.session import small_table

NUM_PREVIEW_VALUES = 4

_SCHEMA = """
    stage string, column_name string, data_type string, n_rows bigint, n_missing bigint,
    first_texts array<string>, first_numbers array<double>
"""


def describe_columns(
    rows: DataFrame,
    stages: Mapping[str, Column],
    columns: Sequence[str],
    order: str,
    first: int = NUM_PREVIEW_VALUES,
) -> DataFrame:
    """Return the data type, row and missing counts, and first few values per stage and column.

    Each stage is a filter condition that must select a subset of the previous stage. One pass
    counts all stages, and the first rows of a later stage bound the search in the earlier ones.

    Null and NaN count as missing. Preview values go in ``first_numbers`` for numeric columns and
    ``first_texts`` for all others.
    """
    data_types = {name: rows.schema[name].dataType for name in columns}
    numeric_columns = {
        name
        for name, data_type in data_types.items()
        if isinstance(data_type, NumericType)
    }
    missing_conditions = [
        (
            is_missing(F.col(name))
            if isinstance(data_type, FractionalType)
            else F.isnull(name)
        )
        for name, data_type in data_types.items()
    ]
    count_exprs = [
        F.array(
            *(
                F.count_if(in_stage & condition)
                for condition in (True, *missing_conditions)
            )
        )
        for in_stage in stages.values()
    ]
    counts = dict(zip(stages, rows.agg(*count_exprs).first()))
    preview_exprs = [
        F.col(name).cast("double" if name in numeric_columns else "string")
        for name in columns
    ]

    profile_rows, candidates_df = [], rows
    for stage in reversed(stages):
        head_rows = (
            candidates_df.where(stages[stage])
            .orderBy(order)
            .select(order, *preview_exprs)
            .take(first)
        )
        if len(head_rows) == first:
            candidates_df = rows.where(F.col(order) <= head_rows[-1][order])
        n_rows, *missing_counts = counts[stage]
        for (name, data_type), n_missing in zip(data_types.items(), missing_counts):
            values = [row[name] for row in head_rows]
            previews = (None, values) if name in numeric_columns else (values, None)
            profile_rows.append(
                (stage, name, data_type.simpleString(), n_rows, n_missing, *previews)
            )
    return small_table(rows.sparkSession, profile_rows, _SCHEMA)
