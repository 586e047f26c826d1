"""Cells: the count, mean and sum of squared deviations of a target for each key combination.

These are sufficient statistics for a least-squares fit and for the squared error of any prediction
that depends only on the keys, so one pass over the rows supports any number of fits.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_to_cells(
    df: DataFrame, keys: Sequence[Column | str], target: Column | str
) -> DataFrame:
    """Aggregate to ``(*keys, n, mean, spread)``, where ``spread`` is the sum of squared deviations."""
    count = F.count("*")
    return df.groupBy(*keys).agg(
        count.alias("n"),
        F.avg(target).alias("mean"),
        (F.var_pop(target) * count).alias("spread"),
    )


def as_cells(df: DataFrame, target: str) -> DataFrame:
    """Convert each row to its own cell, for high-cardinality keys that gain little from grouping."""
    return df.selectExpr("*", "1L AS n", f"double(`{target}`) AS mean", "0D AS spread")


def pool_cells(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge cells by ``keys`` into ``(*keys, n, mean)``, which is sufficient for fitting."""
    return cells.groupBy(*keys).agg(F.sum("n").alias("n"), mean_target().alias("mean"))


def row_count(where: str = "true") -> Column:
    """Return an aggregate expression for the total row count of cells matching ``where``."""
    return F.expr(f"coalesce(sum(n) FILTER (WHERE {where}), 0)")


def mean_target(where: str = "true") -> Column:
    """Return an aggregate expression for the count-weighted mean of cells matching ``where``."""
    return F.try_divide(
        F.expr(f"sum(n * mean) FILTER (WHERE {where})"), row_count(where)
    )


def squared_error(prediction: Column) -> Column:
    """Return a cell's sum of squared errors when all of its rows have the same prediction."""
    residual = F.col("mean") - prediction
    return F.col("spread") + F.col("n") * residual * residual


def rmse(prediction: Column, where: str = "true") -> Column:
    """Return an aggregate expression for the RMSE over cells matching ``where``.

    The result is null if any matching cell has no prediction, since skipping those cells would
    overstate the model's accuracy.
    """
    condition = F.expr(where)
    sse = F.sum(F.when(condition, squared_error(prediction)))
    all_scored = ~F.bool_or(condition & prediction.isNull())
    return F.when(all_scored, F.sqrt(F.try_divide(sse, row_count(where))))
