"""Skew-resistant many-to-one joins.

A :class:`Lookup` estimates its size as it is materialized. If it is small it is broadcast.
Otherwise both sides are shuffled, and hot keys are salted in proportion to their row counts.
All joins are null-safe: a missing category is treated like any other category.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType, BinaryType, NumericType, StringType

from starcast.operators.counting import find_hot_buckets, hash_bucket
from starcast.session import get_shuffle_partitions, small_table
from starcast.sources.scratch import materialize_with_metrics

BROADCAST_LIMIT_SETTING = "spark.starcast.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_ROW_OVERHEAD_BYTES = 32
_CONSERVATIVE_ROW_BYTES = 128
_SALTS_PER_TASK = 8
_BUCKETS_PER_SALT = 8
_STREAM_SALTS = 8

Keys = Sequence[str] | Mapping[str, Column]


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one or a few rows per key, and an upper bound on its size in bytes.

    ``keys`` names the join key columns. A mapping gives the left-side expression that each one
    joins to; with a sequence, each joins to the left-side column of the same name.
    """

    table: DataFrame
    keys: Keys
    size: int

    @classmethod
    def of(cls, table: DataFrame, keys: Keys) -> "Lookup":
        """Materialize ``table`` and estimate its size in the same pass."""
        materialized_df, metrics = materialize_with_metrics(
            table, size=F.zeroifnull(F.sum(estimate_row_bytes(table)))
        )
        return cls(materialized_df, keys, metrics["size"])

    def narrowed(self, table: DataFrame) -> "Lookup":
        """Wrap a filter or projection of this lookup's table, reusing its keys and size bound."""
        return Lookup(table, self.keys, self.size)

    def fits_broadcast(self) -> bool:
        """Return whether the estimated size is within the session's broadcast limit."""
        return self.size <= self._broadcast_limit()

    def heaviest(self, weight_col: str) -> "Lookup":
        """Return the heavy hitters by ``weight_col``, normally few enough to broadcast."""
        if self.fits_broadcast():
            return self
        total_weight = self.table.agg(F.sum(weight_col)).first()[0] or 0
        max_rows = max(self._broadcast_limit() // _CONSERVATIVE_ROW_BYTES, 1)
        return Lookup.of(
            self.table.where(F.col(weight_col) >= total_weight / max_rows), self.keys
        )

    def row_keys(self) -> list[Column]:
        """Return the join key expressions for the left side of the join."""
        if isinstance(self.keys, Mapping):
            return list(self.keys.values())
        return [F.col(name) for name in self.keys]

    def _broadcast_limit(self) -> int:
        conf = self.table.sparkSession.conf
        return int(conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the bytes that each row of ``df`` occupies in a join's hash table."""
    size_exprs = [f"{_ROW_OVERHEAD_BYTES + 8 * len(df.columns)}L"]
    for field in df.schema:
        data_type = field.dataType
        if isinstance(data_type, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        ):
            size_exprs.append(f"8 * coalesce(array_size(`{field.name}`), 0)")
        elif not isinstance(data_type, AtomicType):
            raise TypeError(
                f"cannot measure column {field.name} of type {data_type.simpleString()}"
            )
    return F.expr(" + ".join(size_exprs))


def join_lookups(df: DataFrame, *lookups: Lookup) -> DataFrame:
    """Left join each lookup to ``df``, adding its non-key columns (null for unmatched rows)."""
    joined_df = df
    for lookup in lookups:
        lookup_df, lookup_keys = _with_aliased_keys(lookup)
        if lookup.fits_broadcast():
            joined_df = joined_df.join(
                F.broadcast(lookup_df),
                _null_safe_join_condition(lookup.row_keys(), lookup_keys),
                "left",
            )
        else:
            salts = _Salts.measure(df, lookup.row_keys())
            joined_df = salts.join(joined_df, lookup.row_keys(), lookup_df, lookup_keys)
        joined_df = joined_df.drop(*lookup_keys)
    return joined_df


def filter_by_lookup(
    df: DataFrame, lookup: Lookup, how: Literal["semi", "anti"]
) -> DataFrame:
    """Filter ``df`` with a semi or anti join against a lookup.

    A lookup too large to broadcast uses an unsalted shuffle join, so ``df`` should not be skewed.
    """
    lookup_df, lookup_keys = _with_aliased_keys(lookup)
    right_df = F.broadcast(lookup_df) if lookup.fits_broadcast() else lookup_df
    return df.join(
        right_df, _null_safe_join_condition(lookup.row_keys(), lookup_keys), how
    )


def anti_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left_df`` with no matching key in ``right_df``, which may be far larger.

    A plain anti join would shuffle all keys of ``right_df``. This compares SHA-256 digests of the
    keys instead. If the left digests can be broadcast, ``right_df`` is only scanned; otherwise only
    its distinct digests are shuffled. Both sides may contain duplicate keys.
    """
    digest = _digest(left_df, keys)
    left_lookup = Lookup.of(left_df.select(digest).distinct(), ["_digest"])
    right_digests_df = right_df.select(_digest(right_df, keys))
    if left_lookup.fits_broadcast():
        matched_df = filter_by_lookup(right_digests_df, left_lookup, "semi").distinct()
        matches = left_lookup.narrowed(matched_df.withColumn("_found", F.lit(True)))
    else:
        union_df = left_lookup.table.withColumn("_wanted", F.lit(True)).unionByName(
            right_digests_df.withColumn("_wanted", F.lit(False))
        )
        on_both_sides = (F.min("_wanted") != F.max("_wanted")).alias("_found")
        matches = Lookup.of(
            union_df.groupBy("_digest").agg(on_both_sides).where("_found"), ["_digest"]
        )
    match_lookup = Lookup(matches.table, {"_digest": digest}, matches.size)
    return join_lookups(left_df, match_lookup).where("_found IS NULL").drop("_found")


def _digest(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the keys, length-prefixed so nulls, empty strings and shifted values do not collide."""
    parts = []
    for field in df.select(*keys).schema:
        value = F.col(field.name)
        # Adding zero normalizes -0.0 to 0.0, so both get the same digest.
        text = (value + 0 if isinstance(field.dataType, NumericType) else value).cast(
            "string"
        )
        parts += [F.coalesce(F.octet_length(text), F.lit(-1)).cast("string"), text]
    return F.unhex(F.sha2(F.concat_ws(":", *parts), 256)).alias("_digest")


@dataclass(frozen=True)
class _Salts:
    """Salt counts per hash bucket of the join key, for a salted shuffle join.

    Salts hash to tasks at random, so a bucket gets several salts per task's worth of rows. The
    hot-bucket table ``crowded`` thus has at most a few rows per task, and replication grows the
    lookup table by at most an eighth. A row's salt is a hash of its values and input partition ID,
    so exact duplicates are distributed too, and task retries are deterministic.
    """

    buckets: int
    crowded: DataFrame
    row_hash: Column

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[Column]) -> "_Salts":
        spark = df.sparkSession
        total_salts = _SALTS_PER_TASK * get_shuffle_partitions(spark)
        num_buckets = _BUCKETS_PER_SALT * total_salts
        if df.isStreaming:
            # A stream cannot be counted in advance, so treat every key as hot.
            num_buckets, salt_counts = 1, [(0, _STREAM_SALTS)]
        else:
            total_rows, bucket_counts = find_hot_buckets(
                df, hash_bucket(keys, num_buckets), total_salts // 2
            )
            salt_counts = [
                (bucket, total_salts * count // total_rows)
                for bucket, count in bucket_counts.items()
            ]
        hot_buckets_df = small_table(
            spark, salt_counts, "_bucket bigint, _salts bigint"
        )
        return cls(
            num_buckets, hot_buckets_df, F.xxhash64(F.spark_partition_id(), *df.columns)
        )

    def join(
        self,
        df: DataFrame,
        keys: Sequence[Column],
        lookup_df: DataFrame,
        lookup_keys: Sequence[str],
    ) -> DataFrame:
        salted_df = self._with_salt_count(df, keys).select(
            *df.columns, F.pmod(self.row_hash, "_salts").alias("_salt")
        )
        # Equal numbers of different widths hash differently, so hash both sides in the same types.
        key_pairs = zip(lookup_keys, df.select(*keys).schema, strict=True)
        typed_keys = [F.col(name).try_cast(field.dataType) for name, field in key_pairs]
        replicated_df = self._with_salt_count(lookup_df, typed_keys).select(
            *lookup_df.columns, F.expr("explode(sequence(0L, _salts - 1)) AS _copy")
        )
        condition = _null_safe_join_condition(
            [*keys, F.col("_salt")], [*lookup_keys, "_copy"]
        )
        return salted_df.join(replicated_df.hint("merge"), condition, "left").drop(
            "_salt", "_copy"
        )

    def _with_salt_count(self, df: DataFrame, keys: Sequence[Column]) -> DataFrame:
        in_bucket = hash_bucket(keys, self.buckets) == F.col("_bucket")
        return df.join(F.broadcast(self.crowded), in_bucket, "left").fillna(
            {"_salts": 1}
        )


def _with_aliased_keys(lookup: Lookup) -> tuple[DataFrame, list[str]]:
    aliases = {name: f"_key_{name}" for name in lookup.keys}
    return lookup.table.withColumnsRenamed(aliases), list(aliases.values())


def _null_safe_join_condition(
    keys: Sequence[Column], lookup_keys: Sequence[str]
) -> Column:
    key_pairs = zip(keys, lookup_keys, strict=True)
    return reduce(and_, (key.eqNullSafe(F.col(name)) for key, name in key_pairs))
