"""A skew-tolerant as-of join that avoids materialising row-event pairs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.sources.scratch import spool

# On equal timestamps, events sort before left-side rows, which makes the match inclusive.
_ORDER = ("time", "asks")


def as_of_join(
    rows: DataFrame,
    row_time: Column,
    events: DataFrame,
    event_time: Column,
    key: str,
    value: str,
) -> DataFrame:
    """Add the ``value`` of the latest event for each row's key at or before its time, or null if none.

    Event times must be unique per key. Events with a null value are ignored. Null keys match each
    other, and null times sort first. Duplicate rows are preserved, and an existing column with the
    name given by ``value`` is replaced.

    Rows and events are range-partitioned together into equal-sized blocks, so a skewed key spans
    many blocks. Values are forward-filled within each block, seeded with the last event from the
    preceding blocks.
    """
    columns = {name: rows[f"`{name}`"] for name in rows.columns}
    aliases = {
        name: f"row_{i}" for i, name in enumerate(columns) if name not in (key, value)
    }
    left_df = rows.select(
        F.col(key).alias("key"),
        row_time.alias("time"),
        F.lit(True).alias("asks"),
        F.xxhash64(F.spark_partition_id(), *columns.values()).alias("salt"),
        *(columns[name].alias(alias) for name, alias in aliases.items()),
    )
    projected_df = events.select(key, event_time, F.lit(False), value)
    right_df = projected_df.toDF("key", "time", "asks", "value").where(
        "value IS NOT NULL"
    )
    # The salt only spreads tied rows across partitions, so it does not need to be persisted.
    partitioned_df = left_df.unionByName(right_df, True).repartitionByRange(
        "key", *_ORDER, "salt"
    )
    blocks_df = spool(
        partitioned_df.drop("salt").withColumn("block", F.spark_partition_id())
    )

    fill_window = Window.partitionBy("block", "key").orderBy(
        F.desc("inherited"), *_ORDER
    )
    latest_value = F.last("value", True).over(
        fill_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_df = blocks_df.unionByName(
        _last_event_before_blocks(blocks_df), True
    ).withColumn("value", latest_value)
    output_columns = [
        F.col(aliases.get(name, "key")).alias(name) for name in columns if name != value
    ]
    return filled_df.where("asks").select(*output_columns, F.col("value").alias(value))


def _last_event_before_blocks(blocks_df: DataFrame) -> DataFrame:
    """Return the last event before each block. The unpartitioned window has only one row per block."""
    event_order = F.when(F.isnotnull("value"), F.struct("key", "time"))
    last_events_df = blocks_df.groupBy("block").agg(
        F.max_by(F.struct("key", "value"), event_order).alias("end")
    )
    preceding_window = Window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover_df = last_events_df.withColumn(
        "end", F.last("end", True).over(preceding_window)
    ).where("end IS NOT NULL")
    return carryover_df.select("block", "end.*", F.lit(True).alias("inherited"))
