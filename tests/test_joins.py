"""Test that broadcast and shuffle lookup joins return the same rows and handle skewed keys."""

import math

import pytest
from pyspark.sql import functions as F

from starcast.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    Lookup,
    join_lookups,
    filter_by_lookup,
    anti_join,
)
from tests.support import assert_same_rows, get_physical_plan, session_settings


def test_join_lookups_is_null_safe_and_keeps_unmatched_rows(frame, any_size):
    keys = (
        ["hot"] * 300 + [None] * 200 + ["absent"] * 200 + [f"k{n}" for n in range(100)]
    )
    values = {"hot": 1, None: 2, "": 3, **{f"k{n}": n for n in range(0, 200, 2)}}
    lookup = Lookup.of(frame(values.items(), "key string, value int"), ["key"])
    joined_df = join_lookups(frame(enumerate(keys), "id int, key string"), lookup)
    assert_same_rows(
        joined_df, [(id_, key, values.get(key)) for id_, key in enumerate(keys)]
    )


def test_join_lookups_supports_expression_keys_and_mixed_integer_types(
    spark, frame, any_size
):
    parity = Lookup.of(
        frame([(0, "even")], "rest int, parity string"), {"rest": F.col("id") % 2}
    )
    names = Lookup.of(frame([(1, "one")], "id int, name string"), ["id"])
    expected = [
        (n, None if n % 2 else "even", "one" if n == 1 else None) for n in range(200)
    ]
    assert_same_rows(join_lookups(spark.range(200), parity, names), expected)


def test_lookup_is_broadcast_only_within_size_limit(spark):
    df = spark.range(100)
    small_lookup = Lookup.of(df.withColumn("text", F.lit("x")), ["id"])
    large_lookup = Lookup.of(df.withColumn("text", F.lit("x" * 1000)), ["id"])
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "50000"}):
        assert "SortMergeJoin" not in get_physical_plan(join_lookups(df, small_lookup))
        assert "SortMergeJoin" in get_physical_plan(join_lookups(df, large_lookup))


def test_lookup_rejects_column_types_without_a_size_estimate(spark):
    with pytest.raises(TypeError, match="cannot measure"):
        Lookup.of(spark.range(1).withColumn("texts", F.array(F.lit("x"))), ["id"])


@pytest.mark.parametrize(
    "columns", [["key", "id"], ["key"]], ids=["distinct rows", "exact copies"]
)
def test_skewed_key_is_distributed_across_partitions(spark, many_tasks, columns):
    ids_df = spark.range(24_000, numPartitions=64)
    skewed_df = ids_df.withColumn("key", F.expr("if(id % 2 = 0, -1, id)")).select(
        *columns
    )
    joined_df = join_lookups(
        skewed_df, Lookup.of(skewed_df.groupBy("key").count(), ["key"])
    )
    partition_sizes = (
        joined_df.groupBy(F.spark_partition_id()).agg(F.count("count")).collect()
    )
    assert sum(size for _, size in partition_sizes) == 24_000
    assert max(size for _, size in partition_sizes) < 24_000 / 4


def test_filter_by_lookup_supports_semi_and_anti_joins(frame, any_size):
    df = frame([("a",), ("a",), (None,), ("b",)], "key string")
    lookup = Lookup.of(frame([("a",), (None,)], "key string"), ["key"])
    assert_same_rows(filter_by_lookup(df, lookup, "semi"), [("a",), ("a",), (None,)])
    assert_same_rows(filter_by_lookup(df, lookup, "anti"), [("b",)])


def test_anti_join_distinguishes_null_nan_and_empty_string(frame, any_size):
    schema = "text string, number double"
    existing_rows = [(None, math.nan), ("a", 0.0), ("a", 0.0), ("b", None)]
    new_rows = [("", math.nan), (None, None), (None, None), ("A", 0.0)]
    df = frame([*existing_rows, ("a", -0.0), *new_rows], schema)
    assert_same_rows(
        anti_join(df, frame(existing_rows, schema), ["text", "number"]), new_rows
    )
