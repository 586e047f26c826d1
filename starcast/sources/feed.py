"""The update feed, as batches in arrival order or as a file stream from a landing folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.operators.joins import anti_join
from starcast.schema import FEED_SCHEMA
from starcast.sources.folders import SUCCESS_MARKER_OPTIONS, SUCCESS_MARKER, Folder
from starcast.sources.scratch import spool

DEFAULT_BATCHES = 3


def split_by_arrival_time(
    updates_df: DataFrame, n_batches: int = DEFAULT_BATCHES
) -> list[DataFrame]:
    """Split a stored feed into ``n_batches`` equal ``received_at`` intervals, earliest first."""
    if n_batches < 1:
        raise ValueError(f"the feed needs at least one batch, not {n_batches}")
    received_at = F.col("received_at")
    micros = F.unix_micros(received_at)
    min_micros, max_micros = updates_df.agg(F.min(micros), F.max(micros)).first()
    if min_micros is None:
        return [updates_df]
    span = max_micros - min_micros + 1
    boundaries = [
        F.timestamp_micros(F.lit(min_micros + span * i // n_batches))
        for i in range(n_batches + 1)
    ]
    return [
        updates_df.where((received_at >= start) & (received_at < end))
        for start, end in zip(boundaries, boundaries[1:])
    ]


def land_updates(updates_df: DataFrame, folder: str) -> None:
    """Append a batch of updates to the landing folder that :func:`stream_updates` reads."""
    updates_df.select(*FEED_SCHEMA.names).write.options(
        **SUCCESS_MARKER_OPTIONS
    ).parquet(folder, "append")


def land_new_updates(
    updates_df: DataFrame, folder: str, n_batches: int = DEFAULT_BATCHES
) -> None:
    """Append the updates that are not yet in the landing folder, batched in arrival order."""
    spark = updates_df.sparkSession
    if Folder(spark, folder).holds(SUCCESS_MARKER):
        landed_df = spark.read.schema(FEED_SCHEMA).parquet(folder)
        updates_df = spool(anti_join(updates_df, landed_df, ["update_id"]))
        if updates_df.isEmpty():
            return
    for batch_df in split_by_arrival_time(updates_df, n_batches):
        land_updates(batch_df, folder)


def stream_updates(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a landing folder using the feed schema."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)
