"""Frequency tables, distinct counts and frequent values. Null always counts as one distinct value."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.labels import cast_to_strings, unpivot_columns

# A HyperLogLog sketch of 2**15 registers takes 32 KiB and has a standard error of 0.6%.
SKETCH_PRECISION = 15

_SKETCH_MERGE_GROUPS = 1000
_BUCKETS_PER_FREQUENT_VALUE = 16


def metric_rows(
    df: DataFrame,
    aggregates: Mapping[str, Column],
    label_column: str,
    value_column: str,
) -> DataFrame:
    """Return one label/value row per named aggregate in a single pass, even for empty input."""
    totals_df = df.agg(F.array(*aggregates.values()).alias("totals"))
    metrics = {name: F.col("totals")[i] for i, name in enumerate(aggregates)}
    return totals_df.select(unpivot_columns(metrics, label_column, value_column))


def count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_name, value_text, n)`` for each distinct value per column, in a single pass."""
    unpivoted_df = df.select(
        unpivot_columns(cast_to_strings(columns), "column_name", "value_text")
    )
    return unpivoted_df.groupBy("column_name", "value_text").agg(
        F.count("*").alias("n")
    )


def count_distinct_values(
    df: DataFrame, labels: Mapping[str, str], key: str
) -> DataFrame:
    """Return the exact distinct count of each labelled column as ``(label, total)``.

    The ``key`` column is assumed to be unique, so its row count is used to avoid shuffling its values.
    """
    counts_df = count_values(df.withColumn(key, F.lit(None)), list(labels))
    distinct_count = F.when(F.col("column_name") == key, F.col("n")).otherwise(1)
    totals = {
        label: F.zeroifnull(F.sum(F.when(F.col("column_name") == name, distinct_count)))
        for name, label in labels.items()
    }
    return metric_rows(counts_df, totals, "label", "total")


def estimate_distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_name, n_rows, n_distinct)`` with approximate distinct counts.

    Only fixed-size HyperLogLog sketches are shuffled, never the values themselves.
    """
    sketches = [
        F.hll_sketch_agg(F.xxhash64(name), SKETCH_PRECISION) for name in columns
    ]
    # Merge in two stages so that no single task receives the sketches of every input partition.
    partial_sketches_df = (
        df.withColumn("_merger", F.spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .groupBy("_merger")
        .agg(F.count("*").alias("n"), F.array(*sketches).alias("sketches"))
    )
    estimates = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.expr("coalesce(sum(n), 0) AS n_rows"),
            F.expr(f"hll_sketch_estimate(hll_union_agg(sketches[{i}])) AS n_distinct"),
        )
        for i, name in enumerate(columns)
    ]
    return partial_sketches_df.agg(F.array(*estimates).alias("estimates")).select(
        F.inline("estimates")
    )


def frequent_values(df: DataFrame, column: str, one_in: int) -> DataFrame:
    """Return ``(column, n)`` for values that occur in at least ``1 / one_in`` of the rows.

    The first pass counts rows in a fixed number of hash buckets. A frequent value always falls in
    a hot bucket, so the second pass only needs to count the few values in those buckets.
    """
    bucket = hash_bucket([column], _BUCKETS_PER_FREQUENT_VALUE * one_in)
    total_rows, hot_buckets = find_hot_buckets(df, bucket, one_in)
    counts_df = (
        df.where(bucket.isin(*hot_buckets)).groupBy(column).agg(F.count("*").alias("n"))
    )
    return counts_df.where(F.col("n") * one_in >= total_rows)


def hash_bucket(keys: Sequence[Column | str], num_buckets: int) -> Column:
    """Hash ``keys`` to a deterministic bucket ID in ``[0, num_buckets)``."""
    return F.pmod(F.xxhash64(*keys), num_buckets)


def find_hot_buckets(
    df: DataFrame, bucket: Column, one_in: int
) -> tuple[int, dict[int, int]]:
    """Return the total row count and the sizes of buckets with at least ``1 / one_in`` of the rows."""
    counts_df = df.select(bucket.alias("bucket")).rollup("bucket").count()
    sizes = dict(counts_df.orderBy(F.desc("count")).take(one_in + 1))
    total_rows = sizes.pop(None, 0)
    return total_rows, {
        bucket_id: size
        for bucket_id, size in sizes.items()
        if size * one_in >= total_rows
    }
