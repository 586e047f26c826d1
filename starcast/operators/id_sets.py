"""Membership tests against large ID sets, using broadcast bitmaps to avoid shuffling the rows.

Dense IDs, such as row numbers, are packed into one bitmap per non-empty block of 1,024 IDs. This
takes under two bits per possible ID in a block, small enough to broadcast for hundreds of millions
of rows. IDs that are too sparse for this fall back to a join on the individual IDs.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.operators.joins import Lookup, join_lookups

# ID bit layout, from low to high: bit offset in the word, word index in the block, block ID.
_WORD_SHIFT, _BLOCK_SHIFT = 6, 10
_WORDS_PER_BLOCK = 2 ** (_BLOCK_SHIFT - _WORD_SHIFT)


@dataclass(frozen=True)
class IdSet:
    """A set of integer IDs: a ``lookup`` to join and a membership predicate, ``holds``, on the result."""

    lookup: Lookup
    holds: Column

    @classmethod
    def of(cls, df: DataFrame, id_column: str = "row_id") -> "IdSet":
        """Build a set from the non-null IDs in ``id_column``. Rows are matched on the same column name."""
        id_ = F.col(id_column).cast("bigint")
        ids_df = df.select(id_column).where(id_.isNotNull())
        block_id = F.shiftright(id_, _BLOCK_SHIFT)
        word_index = (
            F.shiftright(id_, _WORD_SHIFT).bitwiseAND(_WORDS_PER_BLOCK - 1).cast("int")
        )
        bit_offset = id_.bitwiseAND(2**_WORD_SHIFT - 1).cast("int")
        bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_offset)

        words = [
            F.bit_or(F.when(word_index == i, bit_mask).otherwise(0))
            for i in range(_WORDS_PER_BLOCK)
        ]
        blocks_df = ids_df.groupBy(block_id.alias("_id")).agg(
            F.array(*words).alias("_listed")
        )
        bitmap_lookup = Lookup.of(blocks_df, {"_id": block_id})
        if bitmap_lookup.fits_broadcast():
            return cls(
                bitmap_lookup, F.col("_listed")[word_index].bitwiseAND(bit_mask) != 0
            )
        distinct_ids_df = ids_df.select(
            id_.alias("_id"), F.lit(True).alias("_listed")
        ).distinct()
        return cls(Lookup.of(distinct_ids_df, {"_id": id_}), F.col("_listed"))

    def is_empty(self) -> bool:
        """Return whether the set contains no IDs."""
        return not self.lookup.size

    def needs_shuffle(self) -> bool:
        """Return whether the set is too large and sparse to broadcast."""
        return not self.lookup.fits_broadcast()

    def mark(self, df: DataFrame, flag_column: str) -> DataFrame:
        """Add a non-null boolean ``flag_column`` indicating whether each row's ID is in the set."""
        flagged_df = join_lookups(df, self.lookup).withColumn(
            flag_column, F.coalesce(self.holds, F.lit(False))
        )
        return flagged_df.drop("_listed")

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ID is in the set (semi join)."""
        return self.mark(df, "_in_set").where("_in_set").drop("_in_set")

    def drop(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ID is not in the set (anti join)."""
        if self.is_empty():
            return df
        return self.mark(df, "_in_set").where("NOT _in_set").drop("_in_set")
