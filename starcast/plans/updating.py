"""Jobs that incrementally apply updates and deletes to stored catalogs and models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.catalog import chain, maintenance
from starcast.catalog.history import TRACKED_COLUMNS, ListingHistory
from starcast.catalog.predictions import DEFAULT_PENALTIES
from starcast.catalog.study import DEFAULT_SETTINGS, StudySettings
from starcast.catalog.withdrawal import SoftDeleteCatalog, batch_requests
from starcast.functions.time import utc_date
from starcast.models.backtest import backtest
from starcast.operators.cells import aggregate_to_cells
from starcast.plans.common import read_clean_catalog
from starcast.schema import FACTORS, TARGET
from starcast.sources.feed import DEFAULT_BATCHES, split_by_arrival_time
from starcast.sources.inputs import read_listings, read_row_picks, read_updates
from starcast.sources.scratch import checkpoint
from starcast.sources.table import Output


def updates_not_in_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows that have no exact match in the catalog."""
    return maintenance.filter_new_updates(
        read_updates(spark, data_dir), read_listings(spark, data_dir)
    )


def catalog_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the feed to the raw catalog, continuing its row ID sequence."""
    catalog = maintenance.RawCatalog(
        Output(spark, output_dir), read_listings(spark, data_dir)
    )
    catalog.apply(read_updates(spark, data_dir))
    return catalog.read()


def clean_catalog_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Insert the feed's new apps into the stored clean catalog."""
    catalog = maintenance.AppendOnlyCatalog(
        Output(spark, output_dir), read_clean_catalog(spark, data_dir)
    )
    for batch in split_by_arrival_time(read_updates(spark, data_dir), batches):
        catalog.apply(batch)
    return catalog.read()


def latest_listing_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert each app's latest rated listing into a clean catalog."""
    catalog = maintenance.CurrentCatalog(
        Output(spark, output_dir), read_clean_catalog(spark, data_dir)
    )
    for batch in split_by_arrival_time(read_updates(spark, data_dir), batches):
        catalog.apply(batch)
    return catalog.read()


def effects_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally update the saved model with new feed apps, without rereading the catalog."""
    model = maintenance.IncrementalModel(
        Output(spark, output_dir), read_clean_catalog(spark, data_dir)
    )
    for batch in split_by_arrival_time(read_updates(spark, data_dir), batches):
        model.apply(batch)
    return model.read().effects().drop("lam")


def listing_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain an SCD Type 2 history of each app's rating and attributes, with validity periods."""
    history = ListingHistory(
        Output(spark, output_dir), read_clean_catalog(spark, data_dir)
    )
    for batch in split_by_arrival_time(read_updates(spark, data_dir), batches):
        history.apply(batch)
    return history.read()


def last_known_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """As-of join each update, rated or not, to its app's most recent prior rated listing."""
    history = ListingHistory(
        Output(spark, output_dir), read_clean_catalog(spark, data_dir)
    )
    updates = read_updates(spark, data_dir)
    history.apply(updates)
    distinct_updates = updates.select("update_id", "app", "seen_at", TARGET).distinct()
    known_exprs = [
        f"known.{name} AS known_{name}"
        for name in (*TRACKED_COLUMNS, "update_id", "seen_at")
    ]
    return history.with_known(distinct_updates).selectExpr(
        *distinct_updates.columns, *known_exprs
    )


def listing_withdrawal(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Soft-delete the selected catalog rows, update the model, and return the outcome per app."""
    catalog = SoftDeleteCatalog(
        Output(spark, output_dir), read_listings(spark, data_dir)
    )
    for delete_requests in batch_requests(read_row_picks(spark, data_dir), batches):
        catalog.withdraw(delete_requests)
    return catalog.outcomes()


def retraining_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the frozen model against a nightly retrained model on each day's new apps."""
    listings = read_listings(spark, data_dir)
    updates = read_updates(spark, data_dir)
    apps = maintenance.get_first_rated_records(listings, updates)
    received_day = utc_date(F.col("received_at")).alias("received_day")
    cells = checkpoint(aggregate_to_cells(apps, [*FACTORS, received_day], TARGET))
    return backtest(cells, "received_day", DEFAULT_PENALTIES)


def chained_reanalysis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the analysis as separate jobs before and after appending the feed; compare the results."""
    listings = read_listings(spark, data_dir)
    updates = read_updates(spark, data_dir)
    return chain.reanalyse_with_updates(
        listings, updates, Output(spark, output_dir), settings
    )
