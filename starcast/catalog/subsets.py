"""Splitting a catalog into two stored tables, by train/holdout split or by analyst selection."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.catalog.study import Study
from starcast.operators.id_sets import IdSet
from starcast.session import run_concurrently
from starcast.sources.scratch import spool
from starcast.sources.table import Output


class SplitError(RuntimeError):
    """Raised when the stored subsets of a split do not reconcile with the catalog."""


def write_split(study: Study, output: Output) -> DataFrame:
    """Write and validate ``train`` and ``holdout``, and return their rows with a ``held`` flag."""
    # An id lookup is cheaper than recomputing the random assignment for each of the two tables.
    holdout_ids = IdSet.of(study.rows.where("held"))
    flagged = (
        study.rows
        if holdout_ids.needs_shuffle()
        else holdout_ids.mark(study.catalog, "held")
    )
    stored = _write_subsets(flagged, "held", {"holdout": True, "train": False}, output)
    validate_row_ids(study.catalog, stored)
    return stored


def write_picked_rows(
    listings: DataFrame, picks: DataFrame, output: Output
) -> DataFrame:
    """Write ``picked_rows`` and ``remaining_rows``, and return their rows with a ``picked`` flag."""
    picked_ids = IdSet.of(picks)
    flagged = picked_ids.mark(listings, "picked")
    if picked_ids.needs_shuffle():
        # Materialize the shuffle join so that it runs only once for both tables.
        flagged = spool(flagged)
    return _write_subsets(
        flagged, "picked", {"picked_rows": True, "remaining_rows": False}, output
    )


def validate_row_ids(catalog: DataFrame, stored: DataFrame) -> None:
    """Check that ``stored`` contains each ``row_id`` of ``catalog`` exactly once, and no others.

    Compares row counts and sums of id hashes to avoid shuffling the ids.
    """
    signed_rows = catalog.selectExpr("row_id", "-1 AS n").union(
        stored.selectExpr("row_id", "1 AS n")
    )
    signed_hash = F.xxhash64("row_id").cast("decimal(19, 0)") * F.col("n")
    count_diff, checksum_diff = signed_rows.agg(F.sum("n"), F.sum(signed_hash)).first()
    if count_diff or checksum_diff:
        raise SplitError(
            f"the split does not hold the catalog's rows; it has {count_diff:+d} rows"
        )


def _write_subsets(
    df: DataFrame, flag_column: str, flag_by_table: Mapping[str, bool], output: Output
) -> DataFrame:
    def write_subset(name: str) -> DataFrame:
        subset = df.where(F.col(flag_column) == flag_by_table[name]).drop(flag_column)
        return (
            output.table(name)
            .replace(subset)
            .withColumn(flag_column, F.lit(flag_by_table[name]))
        )

    first, second = run_concurrently(
        output.spark, [partial(write_subset, name) for name in flag_by_table]
    )
    return first.unionByName(second)
