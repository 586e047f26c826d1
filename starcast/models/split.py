"""Reproducible train/holdout splits, stratified by target, with no unseen levels in the holdout."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.labels import unpivot_columns
from starcast.models.levels import LEVEL_KEYS, LevelTable, explode_levels, level_text
from starcast.operators.cells import mean_target, row_count, aggregate_to_cells
from starcast.operators.joins import join_lookups
from starcast.operators.sampling import (
    Strata,
    stratified_sample_conditions,
    quartile_strata,
)
from starcast.session import locked_cached_property
from starcast.sources.scratch import checkpoint

HOLDOUT_FRACTION = 0.1
SEED = 1


class UnseenLevels:
    """Factor levels that occur only in cells matching a condition and are unseen in the rest."""

    def __init__(
        self,
        cells: DataFrame,
        factors: Sequence[str],
        condition: Column,
        by: Sequence[str] = (),
    ) -> None:
        levels_df = cells.select(
            *by, condition.alias("inside"), explode_levels(factors)
        )
        flagged_df = levels_df.groupBy(*by, *LEVEL_KEYS).agg(
            F.every("inside").alias("new")
        )
        unseen_levels = LevelTable.of(flagged_df.where("new"), factors, by)
        self.flags = [f"new_{factor}" for factor in factors]
        self._lookups = [
            unseen_levels.lookup(factor, F.col("new").alias(flag))
            for factor, flag in zip(factors, self.flags)
        ]

    def needs_shuffle(self) -> bool:
        """Return whether any factor has too many unseen levels to broadcast."""
        return not all(lookup.fits_broadcast() for lookup in self._lookups)

    def mark(self, rows: DataFrame) -> DataFrame:
        """Add a ``new_<factor>`` flag per factor and the count of true flags as ``new_levels``."""
        flagged_df = join_lookups(rows, *self._lookups).fillna(False, self.flags)
        return flagged_df.withColumn(
            "new_levels", sum(F.col(flag).cast("int") for flag in self.flags)
        )


class Split:
    """A train/holdout split whose components are computed lazily.

    An exact fraction of each target quartile is sampled. A sampled row is held out only if each
    of its levels also occurs in an unsampled row, so the trained model can score the entire
    holdout. ``rows`` is scanned several times and must have a finite target and a unique integer ID.
    """

    def __init__(
        self,
        rows: DataFrame,
        target: str,
        factors: Sequence[str],
        fraction: float = HOLDOUT_FRACTION,
        seed: int = SEED,
        id_column: str = "row_id",
    ) -> None:
        self._rows = rows
        self._target = target
        self._factors = factors
        self._share = fraction
        self._seed = seed
        self._id_column = id_column

    @locked_cached_property
    def rows(self) -> DataFrame:
        """All input rows, with a ``held`` flag marking the holdout."""
        if not self._new_levels.needs_shuffle():
            return self._with_held(self._rows)
        # Only sampled rows can be held out, so scan twice to avoid shuffling the rest.
        unsampled_df = self._rows.where(~self._drawn).withColumn("held", F.lit(False))
        return unsampled_df.unionByName(self._with_held(self._rows.where(self._drawn)))

    @locked_cached_property
    def cells(self) -> DataFrame:
        """Target cells keyed by the factors and ``held``. A key combination may have two cells."""
        return _mark_holdout_cells(self._drawn_cells, self._new_levels, self._factors)

    def sample(self) -> DataFrame:
        """Return the sampled rows before the unseen-level check, with their stratum and its size."""
        stratum_columns = {
            "stratum": self._strata.number(),
            "stratum_rows": self._strata.size(),
        }
        return self._rows.where(self._drawn).withColumns(stratum_columns)

    def uncovered(self) -> DataFrame:
        """Return the sampled rows reassigned to the training set, with their unseen-level flags."""
        reassigned_df = self._new_levels.mark(self._rows.where(self._drawn)).where(
            "new_levels > 0"
        )
        return reassigned_df.select(*self._rows.columns, *self._new_levels.flags)

    @locked_cached_property
    def _strata(self) -> Strata:
        return quartile_strata(self._rows, self._target)

    @locked_cached_property
    def _drawn(self) -> Column:
        return stratified_sample_conditions(
            self._rows, self._strata, self._id_column, self._share, [self._seed]
        )[0]

    @locked_cached_property
    def _drawn_cells(self) -> DataFrame:
        keys = [*self._factors, self._drawn.alias("drawn")]
        return checkpoint(aggregate_to_cells(self._rows, keys, self._target))

    @locked_cached_property
    def _new_levels(self) -> UnseenLevels:
        return UnseenLevels(self._drawn_cells, self._factors, F.col("drawn"))

    def _with_held(self, rows: DataFrame) -> DataFrame:
        flagged_df = self._new_levels.mark(rows).withColumn("drawn", self._drawn)
        return flagged_df.select(*rows.columns, _is_holdout().alias("held"))


def repeated_split_cells(
    rows: DataFrame,
    target: str,
    factors: Sequence[str],
    seeds: Sequence[int],
    fraction: float = HOLDOUT_FRACTION,
    id_column: str = "row_id",
) -> DataFrame:
    """Compute :attr:`Split.cells` for each ``seed``, with no more scans than a single split needs."""
    sample_conditions = stratified_sample_conditions(
        rows, quartile_strata(rows, target), id_column, fraction, seeds
    )
    seed_structs = [
        F.struct(F.lit(seed).alias("seed"), is_sampled.alias("drawn"))
        for seed, is_sampled in zip(seeds, sample_conditions)
    ]
    exploded_df = rows.select(*factors, target, F.inline(F.array(*seed_structs)))
    cells = checkpoint(
        aggregate_to_cells(exploded_df, ["seed", *factors, "drawn"], target)
    )
    unseen_levels = UnseenLevels(cells, factors, F.col("drawn"), by=["seed"])
    return _mark_holdout_cells(cells, unseen_levels, ["seed", *factors])


def compute_split_balance(cells: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Return each level's row count and mean target in the training and holdout sets."""
    levels_df = cells.select("held", "n", "mean", explode_levels(factors))
    return levels_df.groupBy(*LEVEL_KEYS).agg(
        row_count("NOT held").alias("n_train"),
        row_count("held").alias("n_holdout"),
        (row_count("held") / row_count()).alias("holdout_share"),
        mean_target("NOT held").alias("train_mean"),
        mean_target("held").alias("holdout_mean"),
    )


def levels_only_in_train(cells: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Return the levels missing from the holdout, with their row counts.

    ``n_only_cause`` counts the rows that have no other train-only level.
    """
    train_only = UnseenLevels(cells, factors, ~F.col("held"))
    level_structs = {
        factor: F.struct(
            level_text(factor).alias("level_text"), F.col(flag).alias("new")
        )
        for factor, flag in zip(factors, train_only.flags)
    }
    flagged_df = train_only.mark(cells).select(
        "n", "new_levels", unpivot_columns(level_structs, "factor", "level")
    )
    return (
        flagged_df.where("level.new")
        .groupBy("factor", "level.level_text")
        .agg(row_count().alias("n"), row_count("new_levels = 1").alias("n_only_cause"))
    )


def _is_holdout() -> Column:
    return F.expr("drawn AND new_levels = 0")


def _mark_holdout_cells(
    cells: DataFrame, unseen_levels: UnseenLevels, keys: Sequence[str]
) -> DataFrame:
    flagged_df = unseen_levels.mark(cells)
    return checkpoint(
        flagged_df.select(*keys, _is_holdout().alias("held"), "n", "mean", "spread")
    )
