"""Additive model: a global mean plus one regularized effect per factor.

Factors are fitted once, in order, each on the residuals of the previous ones::

    effect[level] = sum(residuals of the level's n rows) / (n + penalty)

The penalty shrinks the effects of rare levels towards zero (the baseline predictor of Koren,
"Factor in the Neighbors", ACM TKDD 2010). Effects stay in distributed tables, since the number of
levels grows with the data. Levels are compared as strings, and null is treated as its own level.

With ``by``, one model is fitted per group using the same Spark jobs as a single model. This is how
folds, seeds and per-category models are handled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.models.levels import LevelTable, level_text
from starcast.operators.cells import mean_target
from starcast.operators.joins import Lookup, join_lookups, estimate_row_bytes
from starcast.session import small_table
from starcast.sources.journal import Journal
from starcast.sources.table import Table

# Used when the penalty is not tuned: a level needs ten rows to get half of its unpenalized effect.
DEFAULT_PENALTY = 10.0

SAVED_MODEL_SCHEMA = (
    "factor string, level_text string, n bigint, mu double, lam double, effect double, "
    "stage int, encoding string"
)


@dataclass(frozen=True)
class Term:
    """A fitted factor: its penalty and a lookup of ``(level_text, n, effect)`` rows.

    ``encoding`` is an optional SQL expression for a row's level. It defaults to the factor column.
    """

    factor: str
    penalty: float | Column
    levels: Lookup
    encoding: str | None = None

    def encoded(self, encoding: str | None) -> "Term":
        """Return a term that scores raw rows by applying the ``encoding`` used in training."""
        if encoding is None:
            return self
        join_keys = {**self.levels.keys, "level_text": F.expr(encoding).cast("string")}
        return replace(
            self, levels=replace(self.levels, keys=join_keys), encoding=encoding
        )

    @property
    def column(self) -> str:
        """The name of this term's effect column in scored rows."""
        return f"b_{self.factor}"

    @cached_property
    def effects(self) -> Lookup:
        """A lookup of just the join keys and the effect, aliased to ``column``."""
        return self._named(self.levels)

    @cached_property
    def common_effects(self) -> Lookup:
        """The effects lookup, limited to the most frequent levels if too large to broadcast."""
        return self._named(self.levels.heaviest("n"))

    def _named(self, levels: Lookup) -> Lookup:
        effect = F.col("effect").alias(self.column)
        return levels.narrowed(levels.table.select(*levels.keys, effect))


@dataclass(frozen=True)
class AdditiveModel:
    """A mean ``mu`` and ordered terms. In a grouped model, ``mu`` is a lookup of group means."""

    mu: float | Lookup | None
    terms: tuple[Term, ...] = ()

    @property
    def by(self) -> Sequence[str]:
        """The grouping columns; empty for an ungrouped model."""
        return self.mu.keys if isinstance(self.mu, Lookup) else ()

    @property
    def penalties(self) -> dict[str, float]:
        """Each factor's penalty, in fitting order."""
        return {term.factor: term.penalty for term in self.terms}

    def explain(self, df: DataFrame) -> DataFrame:
        """Add ``mu`` and one ``b_<factor>`` effect column per term, null for unseen levels."""
        explained_df = self._with_effects(df)
        if self.by:
            return join_lookups(explained_df, self.mu)
        return explained_df.withColumn("mu", F.lit(self.mu).cast("double"))

    def predictions(self, unknown: float | None = None) -> list[Column]:
        """Return staged predictions over ``explain`` output: the mean, then one after each term.

        ``unknown`` is the fallback effect for levels not seen in training. By default, an unseen
        level gives a null prediction.
        """
        stages = [F.col("mu")]
        for term in self.terms:
            effect = F.col(term.column)
            filled_effect = (
                effect if unknown is None else F.coalesce(effect, F.lit(unknown))
            )
            stages.append(stages[-1] + filled_effect)
        return stages

    def score(self, df: DataFrame) -> DataFrame:
        """Add each term's effect and the unclipped prediction ``pred``."""
        return self.explain(df).withColumn("pred", self.predictions()[-1]).drop("mu")

    def predict(
        self, df: DataFrame, output_column: str = "pred", unknown: float | None = None
    ) -> DataFrame:
        """Add only the prediction column."""
        scored_df = self.explain(df).withColumn(
            output_column, self.predictions(unknown)[-1]
        )
        return scored_df.drop("mu", *(term.column for term in self.terms))

    def with_term(
        self, factor: str, totals: LevelTable, penalty: float | Column
    ) -> "AdditiveModel":
        """Return the model with a new term, given each level's count ``n`` and ``residual`` sum."""
        effect = (F.col("residual") / (F.col("n") + penalty)).alias("effect")
        observed_levels = replace(totals, rows=totals.rows.where("n > 0"))
        term = Term(factor, penalty, observed_levels.lookup(factor, "n", effect))
        return replace(self, terms=(*self.terms, term))

    def encoded(self, encodings: Mapping[str, str]) -> "AdditiveModel":
        """Return a model that applies per-factor SQL ``encodings`` and includes them when saved."""
        terms = (term.encoded(encodings.get(term.factor)) for term in self.terms)
        return replace(self, terms=tuple(terms))

    def effects(self) -> DataFrame:
        """Return ``(factor, level_text, n, mu, lam, effect)`` per level of an ungrouped model."""
        if self.by or not self.terms:
            raise ValueError(
                "only a single model with at least one term can be listed or saved"
            )
        term_dfs = [
            term.levels.table.select(
                F.lit(term.factor).alias("factor"),
                "level_text",
                "n",
                F.lit(self.mu).cast("double").alias("mu"),
                F.lit(float(term.penalty)).alias("lam"),
                "effect",
            )
            for term in self.terms
        ]
        return reduce(DataFrame.unionByName, term_dfs)

    def save(self, table: Table | Journal, label: str | None = None) -> None:
        """Save the model in one write: its effects, plus a metadata row with each term's stage."""
        effects_df = self.effects()
        metadata = [
            (stage, term.factor, self.mu, term.penalty, term.encoding)
            for stage, term in enumerate(self.terms, start=1)
        ]
        schema = "stage int, factor string, mu double, lam double, encoding string"
        metadata_df = small_table(table.spark, metadata, schema)
        table.replace(
            effects_df.unionByName(metadata_df, allowMissingColumns=True), label
        )

    @classmethod
    def load(cls, table: Table | Journal) -> "AdditiveModel":
        """Load a saved model. Only metadata and sizes are collected; effects stay distributed."""
        df = table.read()
        metadata_aggs = [
            F.max(name).alias(name) for name in ("stage", "mu", "lam", "encoding")
        ]
        size_bytes = F.sum(estimate_row_bytes(df)).alias("size")
        metadata = df.groupBy("factor").agg(*metadata_aggs, size_bytes).collect()
        levels = LevelTable(
            df.where("stage IS NULL"), {row.factor: row.size for row in metadata}
        )
        terms = [
            Term(row.factor, row.lam, levels.lookup(row.factor, "n", "effect"))
            for row in sorted(metadata, key=lambda row: row.stage)
        ]
        encodings = {row.factor: row.encoding for row in metadata}
        return cls(metadata[0].mu, tuple(terms)).encoded(encodings)

    def _with_effects(self, df: DataFrame) -> DataFrame:
        """Join the effects, limiting any shuffle to rows with a rare level where possible."""
        effects = [term.effects for term in self.terms]
        common = [term.common_effects for term in self.terms]
        if all(map(Lookup.fits_broadcast, effects)) or not all(
            map(Lookup.fits_broadcast, common)
        ):
            return join_lookups(df, *effects)
        joined_df = join_lookups(df, *common)
        is_unmatched = reduce(or_, (F.isnull(term.column) for term in self.terms))
        unmatched_df = joined_df.where(is_unmatched).select(*df.columns)
        return joined_df.where(~is_unmatched).unionByName(
            join_lookups(unmatched_df, *effects)
        )


def fit_mean(cells: DataFrame, by: Sequence[str] = ()) -> AdditiveModel:
    """Fit an intercept-only model that predicts the target mean."""
    means_df = cells.groupBy(*by).agg(mean_target().alias("mu"))
    return AdditiveModel(Lookup.of(means_df, by) if by else means_df.first()["mu"])


def fit(
    cells: DataFrame, penalties: Mapping[str, float], by: Sequence[str] = ()
) -> AdditiveModel:
    """Fit the mean and then each factor with its penalty, in the order given.

    ``cells`` is scanned once per factor, so it should be a checkpoint or a stored table.
    """
    return extend(fit_mean(cells, by), cells, penalties)


def extend(
    model: AdditiveModel, cells: DataFrame, penalties: Mapping[str, float]
) -> AdditiveModel:
    """Fit additional factors to the residuals of ``model`` on ``cells``."""
    for factor, penalty in penalties.items():
        if not penalty >= 0:
            raise ValueError(f"the penalty of {factor} must not be negative: {penalty}")
        totals_df = (
            model.predict(cells, unknown=0.0)
            .groupBy(*model.by, level_text(factor).alias("level_text"))
            .agg(F.expr("sum(n) AS n"), F.expr("sum(n * (mean - pred)) AS residual"))
            .withColumn("factor", F.lit(factor))
        )
        model = model.with_term(
            factor, LevelTable.of(totals_df, [factor], model.by), penalty
        )
    return model
