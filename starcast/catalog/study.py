"""The rating study: clean catalog, split, tuned model and published model, each computed once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.catalog.cleaning import clean
from starcast.models.additive import AdditiveModel, extend, fit
from starcast.models.split import HOLDOUT_FRACTION, SEED, Split
from starcast.models.tuning import PenaltyGrid, Tuning, tune
from starcast.operators.id_sets import IdSet
from starcast.schema import FACTORS, TARGET
from starcast.session import locked_cached_property, run_concurrently
from starcast.sources.scratch import spool
from starcast.sources.table import Output, compute_write_fingerprint


@dataclass(frozen=True)
class StudySettings:
    """Settings for the train/holdout split and the penalty grid search."""

    seed: int = SEED
    holdout_share: float = HOLDOUT_FRACTION
    grid: PenaltyGrid = PenaltyGrid()


DEFAULT_SETTINGS = StudySettings()


class Study:
    """The modelling pipeline for a clean ``catalog``, which should be a stored table.

    Stages are evaluated lazily and cached, so a job computes only those it uses.
    """

    def __init__(
        self, catalog: DataFrame, settings: StudySettings = DEFAULT_SETTINGS
    ) -> None:
        self.spark = catalog.sparkSession
        self.catalog = catalog
        self.settings = settings

    @staticmethod
    def of_listings(
        listings: DataFrame,
        extra_columns: Sequence[str] = (),
        settings: StudySettings = DEFAULT_SETTINGS,
    ) -> "Study":
        """Clean raw listings and create a study with only the model columns and ``extra_columns``."""
        return Study(spool(narrowed(clean(listings), extra_columns)), settings)

    @locked_cached_property
    def split(self) -> Split:
        """The train/holdout split."""
        return Split(
            self.catalog,
            TARGET,
            FACTORS,
            self.settings.holdout_share,
            self.settings.seed,
        )

    @locked_cached_property
    def rows(self) -> DataFrame:
        """The catalog, with holdout rows flagged by ``held``."""
        return self.split.rows

    @locked_cached_property
    def cells(self) -> DataFrame:
        """The ratings aggregated by the three factors and ``held``."""
        return self.split.cells

    @locked_cached_property
    def plain_model(self) -> AdditiveModel:
        """The unpenalised model fitted on the training set."""
        return fit(filter_train(self.cells), dict.fromkeys(FACTORS, 0.0))

    @locked_cached_property
    def tuning(self) -> Tuning:
        """The penalty sweeps, and the model fitted on the training set with the best penalties."""
        return tune(self.cells, FACTORS, self.settings.grid)

    @locked_cached_property
    def published_model(self) -> AdditiveModel:
        """The tuned model with its effects refitted on the holdout."""
        return refit_on_holdout(self.tuning.model, self.cells)

    def fit_models(self) -> tuple[AdditiveModel, Tuning]:
        """Fit the unpenalised model and run tuning concurrently, as they are independent."""
        jobs = [lambda: self.plain_model, lambda: self.tuning]
        plain_model, tuning = run_concurrently(self.spark, jobs)
        return plain_model, tuning


class CheckpointedStudy(Study):
    """A study that checkpoints its stages to tables and reuses completed stages across runs.

    ``source_fingerprint`` identifies the input. Each stage is labelled with a fingerprint of the
    input and the settings it depends on, so a change rebuilds only the affected stages.
    """

    def __init__(
        self,
        listings: DataFrame,
        source_fingerprint: str,
        output: Output,
        settings: StudySettings = DEFAULT_SETTINGS,
    ) -> None:
        self.output = output
        self.input_label = compute_write_fingerprint(source_fingerprint)
        self.split_label = compute_write_fingerprint(
            source_fingerprint, settings.seed, settings.holdout_share
        )
        self.model_label = compute_write_fingerprint(source_fingerprint, settings)
        catalog = output.table("clean_catalog").refresh(
            self.input_label, lambda: clean(listings)
        )
        super().__init__(catalog, settings)

    @locked_cached_property
    def rows(self) -> DataFrame:
        table = self.output.table("split")
        if table.label() == self.split_label:
            return IdSet.of(table.read().where("split_name = 'holdout'")).mark(
                self.catalog, "held"
            )
        assignments = with_split_name(self.split.rows).select("row_id", "split_name")
        table.replace(assignments, self.split_label)
        return self.split.rows

    @locked_cached_property
    def cells(self) -> DataFrame:
        return self.output.table("split_cells").refresh(
            self.split_label, lambda: self.split.cells
        )

    @locked_cached_property
    def plain_model(self) -> AdditiveModel:
        parent = super()
        return self._saved("plain_model", self.split_label, lambda: parent.plain_model)

    @locked_cached_property
    def tuning(self) -> Tuning:
        curves_table = self.output.table("tuning_sweeps")
        model_table = self.output.table("tuned_model")
        if curves_table.label() == model_table.label() == self.model_label:
            return Tuning.restore(
                AdditiveModel.load(model_table), curves_table.read(), self.settings.grid
            )
        tuning = super().tuning
        curves_table.replace(tuning.curves(self.spark), self.model_label)
        tuning.model.save(model_table, self.model_label)
        return tuning

    @locked_cached_property
    def published_model(self) -> AdditiveModel:
        parent = super()
        return self._saved(
            "published_model", self.model_label, lambda: parent.published_model
        )

    def _saved(
        self, table_name: str, label: str, build_model: Callable[[], AdditiveModel]
    ) -> AdditiveModel:
        table = self.output.table(table_name)
        if table.label() == label:
            return AdditiveModel.load(table)
        model = build_model()
        model.save(table, label)
        return model


def narrowed(catalog: DataFrame, extra_columns: Sequence[str]) -> DataFrame:
    """Select the columns that the models use, plus ``extra_columns``."""
    required_columns = {"row_id", TARGET, *FACTORS, *extra_columns}
    return catalog.select(
        *(name for name in catalog.columns if name in required_columns)
    )


def refit_on_holdout(tuned_model: AdditiveModel, cells: DataFrame) -> AdditiveModel:
    """Refit the effects on the holdout cells, using the training mean and the tuned penalties.

    The model covers only factor levels in the holdout, and its holdout error is optimistically biased.
    """
    return extend(
        AdditiveModel(tuned_model.mu), filter_holdout(cells), tuned_model.penalties
    )


def filter_train(df: DataFrame) -> DataFrame:
    """Return the training subset of a study's rows or cells."""
    return df.where("NOT held").drop("held")


def filter_holdout(df: DataFrame) -> DataFrame:
    """Return the holdout subset of a study's rows or cells."""
    return df.where("held").drop("held")


def with_split_name(df: DataFrame) -> DataFrame:
    """Replace the ``held`` flag with a ``split_name`` of ``train`` or ``holdout``."""
    return df.withColumn("split_name", F.expr("if(held, 'holdout', 'train')")).drop(
        "held"
    )
