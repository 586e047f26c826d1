"""Shared streaming helpers for starting queries, appending to tables and maintaining totals.

Spark may replay the last batch after a restart. The file sink skips batches already in its commit
log, and a totals table stores the label of its last batch and ignores a replay of it. Either way,
each batch takes effect exactly once.
"""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from types import MappingProxyType
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from starcast.session import is_local_mode, small_table
from starcast.sources.folders import Folder
from starcast.sources.journal import Journal
from starcast.sources.table import Output

Trigger = Mapping[str, Any]

# Process all available data, then stop. ``{"processingTime": "1 minute"}`` keeps a job running.
AVAILABLE_NOW: Trigger = MappingProxyType({"availableNow": True})

# Keep state on disk instead of on the executor heap. Session settings take precedence.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_start_lock = threading.Lock()


@dataclass(frozen=True)
class AppendedTable:
    """An append-only Parquet table written by a single stream through Spark's file sink.

    The sink records each batch's files in a periodically compacted commit log. Spark readers use
    that log instead of listing the data files, so they see only fully committed batches.
    """

    output: Output
    name: str
    schema: StructType
    partitioned_by: Sequence[str] = ()

    @property
    def path(self) -> str:
        """The table's directory."""
        return f"{self.output.path}/{self.name}"

    def follow(
        self, stream_df: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start appending a stream to the table, resuming from the last checkpoint."""
        writer = stream_df.select(*self.schema.names).writeStream.format("parquet")
        if self.partitioned_by:
            writer = writer.partitionBy(*self.partitioned_by)
        return _start_query(
            writer.option("path", self.path), stream_df, self.output, self.name, trigger
        )

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        spark = self.output.spark
        if not Folder(spark, self.path).exists():
            return small_table(spark, [], self.schema)
        return spark.read.schema(self.schema).parquet(self.path)


def start(
    stream_df: DataFrame,
    output: Output,
    name: str,
    process_batch: Callable[[DataFrame, str], None],
    trigger: Trigger = AVAILABLE_NOW,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Call ``process_batch(df, label)`` for each micro-batch, resuming from the last checkpoint.

    ``settings`` apply only to this query and do not override values already set on the session.
    """
    writer = stream_df.writeStream.foreachBatch(
        lambda df, batch_id: process_batch(df, f"batch_{batch_id}")
    )
    return _start_query(
        writer.outputMode("update"), stream_df, output, name, trigger, settings
    )


def deduplicate_updates(updates_df: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``update_id``, keeping the first occurrence.

    An update can be redelivered at any time, which rules out a watermark. The state store therefore
    retains every ``update_id``, but no other columns.
    """
    return updates_df.dropDuplicates(["update_id"])


def upsert_totals(
    table: Journal,
    deltas_df: DataFrame,
    key_cols: Sequence[str],
    batch_label: str,
    **derived_cols: Column,
) -> DataFrame:
    """Add ``deltas_df`` to the table's running totals per key and return the updated table.

    The deltas must include a row count ``n``; a key is deleted when its count reaches zero.
    ``derived_cols`` are recomputed from the updated totals.
    """
    if table.label() == batch_label:
        # The batch was already applied, but it must be fully consumed to commit the stream's state.
        deltas_df.write.format("noop").mode("append").save()
    else:
        combined_df = (
            deltas_df.unionByName(table.read().drop(*derived_cols))
            if table.exists()
            else deltas_df
        )
        sum_exprs = [
            F.sum(name).alias(name)
            for name in deltas_df.columns
            if name not in key_cols
        ]
        table.replace(
            combined_df.groupBy(*key_cols)
            .agg(*sum_exprs)
            .where("n != 0")
            .withColumns(derived_cols),
            batch_label,
        )
    return table.read()


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


def _start_query(
    writer: DataStreamWriter,
    stream_df: DataFrame,
    output: Output,
    name: str,
    trigger: Trigger,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    spark = stream_df.sparkSession
    settings = {**STATE_STORE_SETTINGS, **(settings or {})}
    if is_local_mode(spark):
        # Spark's default would open 200 state stores, which are never coalesced.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _start_lock, _default_session_settings(spark, settings):
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{output.path}/progress/{name}"
        )


@contextmanager
def _default_session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session settings so a query can copy them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
