"""Soft deletion of listings on request, propagated to the clean catalog and its model."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.catalog.cleaning import clean, filter_rated_listings
from starcast.catalog.predictions import DEFAULT_PENALTIES
from starcast.models.additive import AdditiveModel, fit
from starcast.operators.counting import hash_bucket
from starcast.operators.id_sets import IdSet
from starcast.schema import CLEAN_SCHEMA, RAW_SCHEMA, TARGET
from starcast.session import locked_cached_property
from starcast.sources.row_table import RETIRED_ID, RowTable
from starcast.sources.scratch import spool
from starcast.sources.table import Output


def batch_requests(requests: DataFrame, num_batches: int) -> list[DataFrame]:
    """Hash-partition requests into batches. Each request is all the rows of one ``list_name``."""
    if num_batches < 1:
        raise ValueError(f"the requests need at least one batch, not {num_batches}")
    return [
        requests.where(hash_bucket(["list_name"], num_batches) == bucket)
        for bucket in range(num_batches)
    ]


class SoftDeleteCatalog:
    """A raw catalog, its clean catalog and their model, with support for soft deletes.

    A batch writes only changes: a tombstone for each deleted row, a replacement or a tombstone for
    each app whose clean row is deleted, and the model. The model is refitted from app counts per
    rating and combination of factor levels. Integer counts retain no residue of a deleted rating.

    Read the tables through this class. Deleted values remain in the files of earlier versions until
    compaction replaces those files and the folder's retention policy removes them. A scratch
    copy of the duplicate listings persists until the application ends.
    """

    def __init__(
        self,
        output: Output,
        listings: DataFrame,
        penalties: Mapping[str, float] = DEFAULT_PENALTIES,
    ) -> None:
        self.rows = RowTable(output, "remaining_listings")
        self.apps = RowTable(output, "remaining_apps")
        self.counts = output.journal("remaining_ratings")
        self.saved_model = output.journal("remaining_model")
        self.original = output.table("original_predictions")
        self._penalties = penalties
        self._former = {name: f"former_{name}" for name in (TARGET, *penalties)}
        self._replaced = {"row_id": RETIRED_ID, **self._former}

        if not self.rows.journal.exists():
            self.rows.write(
                listings.select(
                    *RAW_SCHEMA.names, _typed_null("row_id").alias(RETIRED_ID)
                )
            )
        if not self.apps.journal.exists():
            apps = clean(self.listings()).withColumn("old_row_id", F.col("row_id"))
            null_columns = {
                former_column: _typed_null(name)
                for name, former_column in self._replaced.items()
            }
            self._put_apps(apps.withColumns(null_columns))
        self._refit()
        if not self.original.exists():
            self.original.replace(self._scored("app").select("row_id", "app", "pred"))

    def withdraw(self, requests: DataFrame) -> None:
        """Soft-delete the rows with the requested ``row_id`` values, ignoring unmatched ids.

        Tombstones are written last, so an interrupted run can be retried with the same requests.
        """
        listings = self.listings()
        rows_to_delete = spool(IdSet.of(requests).keep(listings.select("row_id")))
        ids_to_delete = IdSet.of(rows_to_delete)
        if ids_to_delete.is_empty():
            return
        apps = self.apps.read().select("app", "old_row_id", *self._replaced)
        affected_apps = spool(
            ids_to_delete.keep(apps).withColumnsRenamed(self._replaced)
        )
        if not affected_apps.isEmpty():
            replacements = self._successors(rows_to_delete).withColumnRenamed(
                "app", "heir_of"
            )
            self._put_apps(
                affected_apps.join(replacements, F.expr("app <=> heir_of"), "left")
            )
            self._refit()
        null_columns = [
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in listings.schema
        ]
        self.rows.write(
            rows_to_delete.select(
                *null_columns, rows_to_delete.row_id.alias(RETIRED_ID)
            )
        )

    def listings(self) -> DataFrame:
        """Return the raw rows that have not been deleted."""
        return self.rows.read().select(*RAW_SCHEMA.names)

    def catalog(self) -> DataFrame:
        """Return the clean catalog for the remaining rows."""
        return self.apps.read().select(*CLEAN_SCHEMA.names)

    def model(self) -> AdditiveModel:
        """Load the model fitted on the current clean catalog."""
        return AdditiveModel.load(self.saved_model)

    def outcomes(self) -> DataFrame:
        """Mark each original app ``kept``, ``replaced`` or ``removed``, with its old and new row."""
        original = self.original.read().toDF("old_row_id", "app", "old_pred")
        joined = original.join(self._scored("old_row_id"), "old_row_id", "left")
        outcome = F.when(F.isnull("row_id"), "removed").when(
            F.expr("row_id = old_row_id"), "kept"
        )
        return joined.withColumn("outcome", outcome.otherwise("replaced")).select(
            *original.columns, "outcome", "row_id", TARGET, "pred"
        )

    @locked_cached_property
    def _repeats(self) -> DataFrame:
        """The rated rows dropped by deduplication. Only these can replace a deleted clean row."""
        return spool(
            IdSet.of(self.apps.journal.read()).drop(
                filter_rated_listings(self.listings())
            )
        )

    def _successors(self, rows_to_delete: DataFrame) -> DataFrame:
        """Return each app's first duplicate row that will remain after the deletion."""
        deleted_ids = IdSet.of(
            rows_to_delete.union(self.rows.retired()).union(self.apps.retired())
        )
        return clean(deleted_ids.drop(self._repeats))

    def _put_apps(self, apps: DataFrame) -> None:
        write_no = F.lit(self.apps.journal.last_number() + 1).alias("write_no")
        columns = *CLEAN_SCHEMA.names, "old_row_id", *self._replaced.values()
        self.apps.write(apps.select(*columns, write_no))

    def _refit(self) -> None:
        """Update the counts and the model to the latest apps table version, used as their label."""
        label = str(self.apps.journal.last_number())
        counts = self.counts.refresh(label, self._current_counts)
        if self.saved_model.label() != label:
            cells = counts.withColumnRenamed(TARGET, "mean")
            fit(cells, self._penalties).save(self.saved_model, label)

    def _current_counts(self) -> DataFrame:
        latest_version = self.apps.journal.versions()[-1]
        changed_rows = self.apps.journal.read([latest_version]).where(
            F.col("write_no") == latest_version.number
        )
        increments = changed_rows.select(*self._former, F.lit(1).alias("n"))
        partial_counts = increments.union(
            changed_rows.select(*self._former.values(), F.lit(-1))
        )
        if self.counts.exists():
            partial_counts = partial_counts.unionByName(self.counts.read())
        totals = (
            partial_counts.where(F.isnotnull(TARGET))
            .groupBy(*self._former)
            .agg(F.sum("n").alias("n"))
        )
        return totals.where("n > 0")

    def _scored(self, extra_column: str) -> DataFrame:
        return self.model().predict(
            self.apps.read().select("row_id", extra_column, *self._former)
        )


def _typed_null(column_name: str) -> Column:
    """Return a null with the same data type as the given column."""
    return F.when(F.lit(False), F.col(column_name))
