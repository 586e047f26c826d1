"""Consistent sharding with a Maglev hashing lookup table (Eisenbud et al., NSDI 2016).

Shards get nearly equal numbers of slots, and adding or removing one moves little more than that
shard's share of the rows. All row-level work uses built-in expressions.
"""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_SLOTS = 65_537
# Limit the size of the lookup table because it is broadcast.
MAX_SLOTS = 1 << 21


@dataclass(frozen=True)
class ShardTable:
    """A slot-to-shard lookup table. It depends only on the shards, never on the data."""

    owners: Sequence[int]

    @classmethod
    def fill(cls, shard_ids: Iterable[int], slots: int = DEFAULT_SLOTS) -> "ShardTable":
        """Build the table round-robin, giving each shard the next free slot in its preference list.

        Each preference list has a shard-specific offset and stride, and covers every slot because
        ``slots`` is prime. Keep ``slots`` constant when resharding, and set it to about 100 times
        the number of shards to balance them within 1%.
        """
        shard_ids = sorted(set(shard_ids))
        if not 0 < len(shard_ids) <= slots <= MAX_SLOTS or not _is_prime(slots):
            raise ValueError(
                f"need 1 <= shards <= slots <= {MAX_SLOTS}, and a prime for slots"
            )
        preferences = [_preferences(shard_id, slots) for shard_id in shard_ids]
        owners = [None] * slots
        for i in range(slots):
            shard_index = i % len(shard_ids)
            free_slot = next(
                slot for slot in preferences[shard_index] if owners[slot] is None
            )
            owners[free_slot] = shard_ids[shard_index]
        return cls(tuple(owners))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the table as a DataFrame with ``slot`` and ``shard`` columns."""
        owners = F.split(F.lit(",".join(map(str, self.owners))), ",").cast("array<int>")
        return spark.range(1, numPartitions=1).select(
            F.posexplode(owners).alias("slot", "shard")
        )


def assign_shards(
    df: DataFrame, table: ShardTable, key: Column | str = "doc_id"
) -> DataFrame:
    """Add ``slot`` (a hash of the key) and its ``shard``, using a broadcast join to avoid a shuffle.

    Rows with equal keys, including nulls, go to the same shard. With a unique key such as the
    default, a dominant source or a large group of duplicates causes no skew. Existing ``slot`` and
    ``shard`` columns are replaced, and empty input produces empty output.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(len(table.owners))).cast("int")
    slotted_df = df.withColumn("slot", slot).drop("shard")
    lookup_df = table.to_frame(df.sparkSession)
    joined_df = slotted_df.join(
        F.broadcast(lookup_df), slotted_df["slot"] == lookup_df["slot"], "left"
    )
    return joined_df.drop(lookup_df["slot"])


def write_shards(
    df: DataFrame, output_dir: str, table: ShardTable, key: Column | str = "doc_id"
) -> DataFrame:
    """Write the rows to ``output_dir/shard=N`` and read them back. The directory must not exist.

    A shard too large for one task is written by several, so its size is not limited.
    """
    sharded_df = assign_shards(df, table, key)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)
    return df.sparkSession.read.schema(sharded_df.schema).parquet(output_dir)


def _preferences(shard_id: int, slots: int) -> Iterator[int]:
    digest = hashlib.sha256(str(shard_id).encode()).digest()
    offset = int.from_bytes(digest[:8])
    stride = int.from_bytes(digest[8:16]) % (slots - 1) + 1
    return ((offset + step * stride) % slots for step in range(slots))


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, isqrt(number) + 1)
    )
