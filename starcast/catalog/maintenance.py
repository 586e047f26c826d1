"""Incremental maintenance of stored catalogs and models from batches of the update feed.

Each class initializes its tables from a catalog if they do not exist, and processes batches through
``apply``. Batch writes are incremental, atomic and idempotent. To recover from an interrupted run,
replay the same batches.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.catalog.cleaning import filter_rated_listings, with_numeric_counts
from starcast.catalog.predictions import DEFAULT_PENALTIES
from starcast.models.additive import AdditiveModel, fit
from starcast.operators.cells import as_cells, pool_cells
from starcast.operators.joins import anti_join
from starcast.operators.ordering import keep_first, number_rows
from starcast.schema import LISTING_COLUMNS, TARGET, require_schema
from starcast.sources.keyed_table import KeyedTable
from starcast.sources.table import Output

ARRIVAL_ORDER = ("received_at", "update_id")

# Labels cannot contain a minus sign, so it is spelled out.
_MINUS = "minus"


def order_by_newest() -> list[Column]:
    """Return sort keys that order updates by crawl time, descending with nulls last."""
    return [F.desc_nulls_last("seen_at"), F.desc_nulls_last("update_id")]


def order_by_oldest() -> list[Column]:
    """Return sort keys that order updates by crawl time, ascending with nulls last."""
    return [F.asc_nulls_last("seen_at"), F.asc("update_id")]


def filter_new_updates(updates: DataFrame, listings: DataFrame) -> DataFrame:
    """Anti-join updates to listings on all listing columns. Null matches null; NaN matches NaN."""
    return anti_join(
        updates.select("update_id", *LISTING_COLUMNS), listings, LISTING_COLUMNS
    )


def get_first_rated_updates(updates: DataFrame) -> DataFrame:
    """Return each app's first rated update in arrival order, cleaned."""
    return with_numeric_counts(
        keep_first(filter_rated_listings(updates), ["app"], ARRIVAL_ORDER)
    )


def get_first_rated_records(listings: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each app's first rated row, cleaned. Listings take precedence over updates."""
    combined = (
        filter_rated_listings(listings)
        .select("row_id", *LISTING_COLUMNS)
        .unionByName(filter_rated_listings(updates), True)
    )
    sort_keys = [F.asc_nulls_last("row_id"), *ARRIVAL_ORDER]
    return with_numeric_counts(keep_first(combined, ["app"], sort_keys))


def with_null_update_id(listings: DataFrame) -> DataFrame:
    """Add a null ``update_id`` to raw listings so that updates can be appended to them."""
    return listings.withColumn("update_id", F.lit(None).cast("bigint"))


def get_rows_to_append(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the updates missing from a raw catalog, assigned its next row ids in arrival order."""
    require_schema(updates, existing.select(*LISTING_COLUMNS).schema)
    appended = existing.where("update_id IS NOT NULL")
    new_updates = updates.dropDuplicates(["update_id"]).join(
        appended, "update_id", "anti"
    )
    return _assign_row_ids(_get_max_row_id(existing), new_updates).select(
        *existing.columns
    )


class RawCatalog:
    """All listings, with each update appended once under the next available ``row_id``.

    The original listings are written once and never modified. Appended listings are keyed by
    ``update_id``, so a batch looks up only its own ids, and their writes are compacted.
    Each write is labelled with its maximum ``row_id``, so the next batch need not scan for it.
    """

    def __init__(self, output: Output, listings: DataFrame) -> None:
        table = output.table("original_listings")
        stored = table.read() if table.exists() else table.replace(listings)
        self.original = with_null_update_id(stored)
        self.appended = KeyedTable(output, "appended_listings", "update_id")

    def apply(self, updates: DataFrame) -> None:
        """Append the updates that are not yet in the table, in arrival order."""
        require_schema(updates, self.original.select(*LISTING_COLUMNS).schema)
        deduplicated = updates.dropDuplicates(["update_id"])
        if label := self.appended.journal.label():
            new_rows = _assign_row_ids(
                int(label.replace(_MINUS, "-")), self.appended.absent(deduplicated)
            )
        else:
            new_rows = _assign_row_ids(_get_max_row_id(self.original), deduplicated)
        if (max_row_id := _get_max_row_id(new_rows)) is not None:
            listings = new_rows.select(*self.original.columns)
            self.appended.put(listings, label=str(max_row_id).replace("-", _MINUS))

    def read(self) -> DataFrame:
        """Return all listings; ``update_id`` is null for the original ones."""
        if not self.appended.journal.exists():
            return self.original
        return self.original.unionByName(self.appended.read())


class AppendOnlyCatalog:
    """A clean catalog that inserts new apps and never updates existing rows."""

    def __init__(self, output: Output, catalog: DataFrame) -> None:
        self.apps = KeyedTable(output, "merged_catalog", "app")
        if not self.apps.journal.exists():
            lineage_exprs = ("row_id", "bigint(NULL) AS update_id")
            self.apps.upsert(catalog.selectExpr(*LISTING_COLUMNS, *lineage_exprs))

    def apply(self, updates: DataFrame) -> None:
        """Insert the batch's new apps. Batches must be applied in arrival order."""
        new_apps = self.apps.absent(get_first_rated_updates(updates))
        self.apps.upsert(
            new_apps.selectExpr(*LISTING_COLUMNS, "bigint(NULL) AS row_id", "update_id")
        )

    def read(self) -> DataFrame:
        """Return one row per app, with its source ``row_id`` or ``update_id``."""
        return self.apps.read()


class CurrentCatalog:
    """A clean catalog that keeps each app's most recently crawled rated listing."""

    def __init__(self, output: Output, catalog: DataFrame) -> None:
        self.apps = KeyedTable(output, "current_catalog", "app", order_by_newest())
        if not self.apps.journal.exists():
            lineage_exprs = ("bigint(NULL) AS update_id", "timestamp(NULL) AS seen_at")
            self.apps.upsert(catalog.selectExpr(*LISTING_COLUMNS, *lineage_exprs))

    def apply(self, updates: DataFrame) -> None:
        """Upsert the batch's rated updates. Batches may be applied in any order."""
        rated_updates = with_numeric_counts(filter_rated_listings(updates))
        self.apps.upsert(
            rated_updates.selectExpr(
                *LISTING_COLUMNS, "update_id", "timestamp(seen_at)"
            )
        )

    def read(self) -> DataFrame:
        """Return one row per app; ``update_id`` is null if no update has replaced the original."""
        return self.apps.read().drop("seen_at")


class IncrementalModel:
    """The additive model of an :class:`AppendOnlyCatalog`, refitted from stored cells per batch.

    The cells are sufficient statistics, so the result equals a full refit on every app. The cells
    and the model are labelled with the latest version of the apps table that they include, so an
    interrupted run can resume where it stopped.
    """

    def __init__(
        self,
        output: Output,
        catalog: DataFrame,
        penalties: Mapping[str, float] = DEFAULT_PENALTIES,
    ) -> None:
        self.apps = KeyedTable(output, "counted_apps", "app")
        self.cells = output.journal("counted_cells")
        self.model = output.journal("refreshed_model")
        self._penalties = penalties
        self._columns = ("app", TARGET, *penalties)
        if not self.apps.journal.exists():
            self._add(catalog)
        self._catch_up()

    def apply(self, updates: DataFrame) -> None:
        """Add new apps, then refit and save the model. Batches must be applied in arrival order."""
        self._add(
            self.apps.absent(get_first_rated_updates(updates).select(*self._columns))
        )
        self._catch_up()

    def read(self) -> AdditiveModel:
        """Load the most recently saved model."""
        return AdditiveModel.load(self.model)

    def _add(self, apps: DataFrame) -> None:
        write_no = F.lit(self.apps.journal.last_number() + 1).alias("write_no")
        self.apps.upsert(apps.select(*self._columns, write_no))

    def _catch_up(self) -> None:
        label = str(self.apps.journal.last_number())
        cells = self.cells.refresh(label, self._current_cells)
        if self.model.label() != label:
            fit(cells, self._penalties).save(self.model, label)

    def _current_cells(self) -> DataFrame:
        processed_version = int(self.cells.label() or 0)
        journal = self.apps.journal
        recent_rows = journal.read(
            [
                version
                for version in journal.versions()
                if version.number > processed_version
            ]
        )
        partial_cells = as_cells(
            recent_rows.where(F.col("write_no") > processed_version), TARGET
        )
        if processed_version:
            partial_cells = partial_cells.unionByName(
                self.cells.read(), allowMissingColumns=True
            )
        return pool_cells(partial_cells, list(self._penalties))


def _get_max_row_id(listings: DataFrame) -> int | None:
    return listings.agg(F.max("row_id")).first()[0]


def _assign_row_ids(max_row_id: int | None, updates: DataFrame) -> DataFrame:
    return number_rows(updates, ARRIVAL_ORDER, "row_id", start=(max_row_id or 0) + 1)
