"""Utilities for splitting documents into size-bounded blocks and applying kernels per group."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starcast.llm.workers import (
    BATCH_BYTES,
    Columns,
    ship_library,
    make_table_builder,
    sanitize_text,
)
from starcast.session import get_shuffle_partitions

_ROW_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class BlockedRows:
    """Rows in size-bounded groups. The int column ``key`` holds group ids in ``[0, count)``."""

    rows: DataFrame
    key: str
    count: int

    def apply(
        self, kernel: Callable[[int, pa.Table], Columns], schema: str
    ) -> DataFrame:
        """Call ``kernel`` with each group's id and rows."""
        to_table = make_table_builder(schema)
        groups = self._dealt(self.rows)
        return groups.applyInArrow(
            lambda key, rows: to_table(kernel(key[0].as_py(), rows)), schema
        )

    def apply_with(
        self,
        other_df: DataFrame,
        kernel: Callable[[pa.Table, pa.Table], Columns],
        schema: str,
    ) -> DataFrame:
        """Cogroup with ``other_df`` by group id and call ``kernel`` with the rows of both sides."""
        to_table = make_table_builder(schema)
        groups = self._dealt(self.rows).cogroup(self._dealt(other_df))
        return groups.applyInArrow(
            lambda left, right: to_table(kernel(left, right)), schema
        )

    def _dealt(self, df: DataFrame) -> GroupedData:
        """Assign groups to partitions round-robin, since hash partitioning would cause skew."""
        ship_library(df.sparkSession)
        num_partitions = max(
            min(self.count, get_shuffle_partitions(df.sparkSession)), 1
        )
        return df.repartitionById(num_partitions, self.key).groupBy(self.key)


def assign_blocks(
    docs: DataFrame,
    total_bytes: int,
    block_bytes: int = BATCH_BYTES,
    extra_cols: Sequence[Column | str] = (),
) -> BlockedRows:
    """Assign documents to blocks, returning ``block``, ``doc_id``, ``text`` and ``extra_cols``.

    ``total_bytes`` is the result of :func:`estimate_text_bytes`. A row's block is a hash of its id
    and text, so duplicate texts and rows from one source are spread evenly, and the assignment is
    deterministic across partitionings and retries.
    """
    num_blocks = total_bytes // block_bytes + 1
    block = (
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_blocks))
        .cast("int")
        .alias("block")
    )
    return BlockedRows(
        docs.select(block, doc_id(), sanitize_text(), *extra_cols), "block", num_blocks
    )


def in_cells(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup by ``keys`` and call ``kernel`` for each key present on both sides.

    The groups on both sides must be bounded in size.
    """
    ship_library(left.sparkSession)
    to_table = make_table_builder(schema)
    column_names = StructType.fromDDL(schema).names

    def run_kernel(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        return to_table(
            kernel(left_rows, right_rows)
            if len(left_rows) and len(right_rows)
            else dict.fromkeys(column_names, [])
        )

    # Re-alias to avoid ambiguous column references when both sides derive from the same table.
    right = right.select(*(F.col(name).alias(name) for name in right.columns))
    return (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInArrow(run_kernel, schema)
    )


def estimate_text_bytes(docs: DataFrame) -> int:
    """Estimate the total text size in bytes, including a fixed per-row overhead."""
    row_bytes = F.zeroifnull(F.octet_length("text")).cast("long") + _ROW_OVERHEAD_BYTES
    return docs.agg(F.zeroifnull(F.sum(row_bytes))).first()[0]


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")
