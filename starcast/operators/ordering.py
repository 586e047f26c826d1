"""Deduplication, top-N and row numbering without shuffling a whole group to one task.

``order`` must break all ties between distinct rows, or results are nondeterministic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.session import small_table
from starcast.sources.scratch import spool

Order = Sequence[Column | str]


def keep_first(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in ``order``."""
    return top_per_group(df, keys, order, limit=1, place="_place").drop("_place")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, limit: int, place: str = "place"
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based rank in the ``place`` column.

    Spark applies the limit in every input task before it shuffles (a partial ``WindowGroupLimit``),
    so even a hot key shuffles only ``limit`` rows per task. This optimization applies only up to a
    configured threshold, so a larger limit is rejected rather than run with skew.
    """
    threshold_key = "spark.sql.optimizer.windowGroupLimitThreshold"
    if limit > int(df.sparkSession.conf.get(threshold_key)):
        raise ValueError(
            f"keeping {limit} rows per key needs {threshold_key} to be at least that"
        )
    # Sorting on a leading hash resolves nearly all comparisons without reading the keys.
    window = Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(*order)
    return df.withColumn(place, F.row_number().over(window)).where(
        F.col(place) <= limit
    )


def top_rows(
    df: DataFrame, order: Order, limit: int, place: str = "place"
) -> DataFrame:
    """Return the first ``limit`` rows overall, ranked from 1. Only these go to a single task."""
    top_df = df.orderBy(*order).limit(limit)
    return top_df.select(F.row_number().over(Window.orderBy(*order)).alias(place), "*")


def number_rows(
    df: DataFrame, order: Order, output_col: str, start: int = 1
) -> DataFrame:
    """Number all rows consecutively from ``start``.

    A distributed sort range-partitions the rows. Each row's number is its position within its
    partition, offset by the row count of the preceding partitions.
    """
    sorted_df = _sort_into_blocks(df, order, weight=F.lit(1))
    row_number = F.col("_earlier") + (F.col("_tick") - F.col("_first_tick")) + start
    return sorted_df.select(*df.columns, row_number.alias(output_col))


def running_total(
    df: DataFrame, order: Order, weight: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of the integer column ``weight``, including the current row."""
    sorted_df = _sort_into_blocks(df, order, weight=F.col(weight))
    window = Window.partitionBy("_block").orderBy("_tick")
    cumulative_sum = F.col("_earlier") + F.sum(weight).over(window)
    return sorted_df.select(*df.columns, cumulative_sum.alias(output_col))


def _sort_into_blocks(df: DataFrame, order: Order, weight: Column) -> DataFrame:
    """Sort globally, adding an increasing row ID and the total weight of preceding partitions.

    The result is materialized because range partition boundaries are sampled and would change on
    recomputation. Only one row per partition is collected and broadcast.
    """
    id_columns = {
        "_block": F.spark_partition_id(),
        "_tick": F.monotonically_increasing_id(),
    }
    sorted_df = spool(df.orderBy(*order).withColumns(id_columns))
    partition_stats = (
        sorted_df.groupBy("_block").agg(F.min("_tick"), F.sum(weight)).collect()
    )
    offsets, cumulative_weight = [], 0
    for partition_id, first_row_id, partition_weight in sorted(partition_stats):
        offsets.append((partition_id, first_row_id, cumulative_weight))
        cumulative_weight += partition_weight
    schema = "_block int, _first_tick bigint, _earlier bigint"
    return sorted_df.join(
        F.broadcast(small_table(df.sparkSession, offsets, schema)), "_block"
    )
