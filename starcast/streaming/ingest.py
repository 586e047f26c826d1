"""Streaming ingestion and cleaning of CSV files and feed updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from starcast.catalog.cleaning import filter_rated_listings, with_numeric_counts
from starcast.catalog.maintenance import order_by_oldest
from starcast.catalog.rules import corruption_checks, drop_reasons
from starcast.functions.labels import first_matching_label
from starcast.schema import LISTING_COLUMNS, LISTING_SCHEMA
from starcast.sources.csv_files import (
    MAX_RECORD_BYTES,
    parse_multiline_listings,
    stream_csv_lines,
    stream_csv_listings,
)
from starcast.sources.keyed_table import KeyedTable
from starcast.sources.table import Output
from starcast.streaming.runner import AVAILABLE_NOW, AppendedTable, Trigger, start

_PARSED_SCHEMA = StructType([StructField("file_name", StringType()), *LISTING_SCHEMA])
_ROUTING_FIELDS = [StructField(name, StringType()) for name in ("reason", "table")]
_ROUTED_SCHEMA = StructType([*_PARSED_SCHEMA, *_ROUTING_FIELDS])


class CsvIngest:
    """Routes each incoming CSV row to ``rated_rows``, or to ``quarantine`` with a reason.

    Both tables are partitions of the ``ingested`` directory and share its commit log, so each file
    is parsed once and each batch is committed to both tables atomically.
    """

    def __init__(self, output: Output) -> None:
        self.output = output
        self.ingested = AppendedTable(output, "ingested", _ROUTED_SCHEMA, ["table"])

    def start(
        self,
        input_dir: str,
        files_per_batch: int | None = None,
        trigger: Trigger = AVAILABLE_NOW,
    ) -> StreamingQuery:
        """Start ingesting from ``input_dir``. Files must be moved there atomically."""
        return self._route(
            stream_csv_listings(self.output.spark, input_dir, files_per_batch), trigger
        )

    def rated_rows(self) -> DataFrame:
        """Return the valid, rated rows with their ``file_name``."""
        return self._table("rated_rows").drop("reason")

    def quarantine(self) -> DataFrame:
        """Return the rejected rows with their ``file_name`` and ``reason``."""
        return self._table("quarantine")

    def read(self) -> DataFrame:
        """Count the total, corrupt, unrated and rated rows per file across both tables."""
        by_file = self.ingested.read().groupBy("file_name")
        reason = F.col("reason")
        return by_file.agg(
            F.count("*").alias("n_rows"),
            F.count_if(reason.isin(*corruption_checks())).alias("n_corrupt"),
            F.count_if(reason == "unrated").alias("n_unrated"),
            F.count_if(reason.isNull()).alias("n_rated"),
        )

    def _route(self, listings_df: DataFrame, trigger: Trigger) -> StreamingQuery:
        flagged_df = listings_df.withColumn(
            "reason", first_matching_label(drop_reasons())
        )
        target_table = F.expr("if(reason IS NULL, 'rated_rows', 'quarantine')")
        return self.ingested.follow(
            flagged_df.withColumn("table", target_table), trigger
        )

    def _table(self, name: str) -> DataFrame:
        return self.ingested.read().where(F.col("table") == name).drop("table")


class MultilineCsvIngest(CsvIngest):
    """A :class:`CsvIngest` that supports line breaks inside quoted fields.

    Tracking quotes across the splits of a large file requires windows and joins, which Spark allows
    only within a micro-batch, where the file sink is unavailable. Each batch is therefore staged in
    the ``parsed`` table, and a second stream writes it to the sink. Both steps are idempotent on
    batch replay. The staging table holds one batch at a time, so file listing cost does not grow.
    """

    def __init__(
        self, output: Output, longest_record_bytes: int = MAX_RECORD_BYTES
    ) -> None:
        super().__init__(output)
        self.parsed = output.table("parsed")
        self.longest_record_bytes = longest_record_bytes

    def start(
        self,
        input_dir: str,
        files_per_batch: int | None = None,
        trigger: Trigger = AVAILABLE_NOW,
    ) -> StreamingQuery:
        """Start ingesting from ``input_dir``. Files must be moved there atomically."""
        spark = self.output.spark
        max_record_bytes = self.longest_record_bytes

        def process_batch(lines_df: DataFrame, batch_label: str) -> None:
            self.parsed.refresh(
                batch_label,
                lambda: parse_multiline_listings(lines_df, input_dir, max_record_bytes),
            )
            parsed_df = spark.readStream.schema(_PARSED_SCHEMA).parquet(
                self.parsed.path
            )
            self._route(parsed_df, AVAILABLE_NOW).awaitTermination()

        source_df = stream_csv_lines(spark, input_dir, files_per_batch, line_end="\n")
        return start(source_df, self.output, "parsed", process_batch, trigger)


class FirstRatedListings:
    """Maintains each app's earliest rated listing by crawl time, regardless of arrival order."""

    def __init__(self, output: Output) -> None:
        self.output = output
        self.apps = KeyedTable(output, "first_rated", "app", order_by_oldest())

    def start(
        self, updates_df: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start upserting updates. The table is the only state, and upserts are idempotent."""
        listings_df = with_numeric_counts(filter_rated_listings(updates_df))
        candidates_df = listings_df.select(*LISTING_COLUMNS, "update_id", "seen_at")
        return start(
            candidates_df, self.output, "first_rated", self.apps.upsert, trigger
        )

    def read(self) -> DataFrame:
        """Return one cleaned row per app, with its source ``update_id``."""
        return self.apps.read().drop("seen_at")
