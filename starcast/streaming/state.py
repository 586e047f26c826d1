"""A keyed streaming changelog with retractions, using only built-in aggregations."""

from collections.abc import Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# By default Spark rejects chained aggregations in update mode, because the second sees a key again
# in every batch that updates it, and a watermark may drop the output of the first. Both are safe
# here: the repeats are counted deliberately, and there is no watermark.
CHAINED_AGGREGATION_SETTINGS = MappingProxyType(
    {"spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"}
)


def build_latest_row_changelog(
    stream_df: DataFrame, key_col: str, order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Emit ``columns`` of each key's latest row, with ``n`` = 1 on insert and -1 on retraction.

    The latest row has the greatest ``order`` (nulls first), with ties going to the greatest
    ``columns``. Summing ``n`` therefore counts each key once, at its latest row. Stale rows,
    duplicates and updates that leave ``columns`` unchanged emit nothing. Null is a valid key.
    Start the query in update mode with ``CHAINED_AGGREGATION_SETTINGS``.

    An aggregation emits its new value but not the previous one. A second aggregation therefore
    numbers the batches that update a key, and a third stores their results in alternating odd and
    even slots, exposing the values before and after each batch. State per key has a fixed size, a
    batch looks up only its own keys, and all three steps share one shuffle. Map-side aggregation
    reduces each task's rows to one per key before that shuffle, so hot keys do not cause skew.
    """
    entry = F.struct(F.struct(*order).alias("order"), F.struct(*columns).alias("row"))
    latest_df = stream_df.groupBy(F.col(key_col).alias("key")).agg(
        F.max(entry).alias("entry")
    )
    versioned_df = latest_df.groupBy("key").agg(
        F.max("entry").alias("entry"), F.count("*").alias("turn")
    )
    slots_df = versioned_df.groupBy("key").agg(
        F.expr("max(entry) FILTER (WHERE turn % 2 = 1) AS odd"),
        F.expr("max(entry) FILTER (WHERE turn % 2 = 0) AS even"),
    )
    # Nulls sort first, so a new key's empty slot takes the position of the previous value.
    changes_df = slots_df.where("odd.row IS DISTINCT FROM even.row").select(
        F.posexplode(F.sort_array(F.array("odd", "even"))).alias("arrives", "entry")
    )
    return changes_df.where("entry IS NOT NULL").select(
        "entry.row.*", F.expr("2 * arrives - 1 AS n")
    )
