"""A table with one row per key that supports batch upserts without a full shuffle or rewrite.

Rows are bucketed by key, so a join with a batch shuffles only the batch. Batches are appended, and
versions are compacted only when the newer ones reach a set fraction of an older one's size.
This keeps both the version count and write amplification logarithmic in the table size.
Buckets are sorted, so looking up a few keys reads only the Parquet pages that contain them.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starcast.operators.ordering import Order, keep_first
from starcast.session import is_local_mode, get_shuffle_partitions
from starcast.sources.folders import SUCCESS_MARKER_OPTIONS, Folder
from starcast.sources.journal import Journal
from starcast.sources.scratch import materialize_with_metrics
from starcast.sources.table import Output

PAGE_ROWS = 1000
# Lookups with more keys than this scan the buckets instead of using predicate pushdown.
MOST_PUSHED_KEYS = 320

# The key encoded as a non-null string, because a null-safe join cannot use bucketing.
_KEY_COLUMN = "_key"
# The sort key. It is prefixed with the bucket ID so page min/max ranges never overlap across buckets.
_KEY_POSITION_COLUMN = "_key_place"
_BUCKETS_MARKER = "_buckets-"
# Parquet skips pages per value for IN lists up to this size, and by min/max range for longer ones.
_MAX_IN_LIST_SIZE = 10


class KeyedTable:
    """A table that keeps the first row by ``order`` among all rows ever written for a ``key``.

    Precedence depends only on ``order``, so batches may be late, out of order or replayed. Without
    an order, each key must be written only once; see :meth:`absent`. With ``subkeys``, each key has
    one row per combination of subkey values, which should have low cardinality.
    """

    def __init__(
        self,
        output: Output,
        name: str,
        key: str,
        order: Order = (),
        subkeys: Sequence[str] = (),
    ) -> None:
        self.journal = _BucketedJournal(output.spark, f"{output.path}/{name}")
        self._key = key
        self._order = order
        self._subkeys = subkeys

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Upsert a batch of rows atomically."""
        self.put(self.winners(df), label)

    def put(self, df: DataFrame, label: str | None = None) -> None:
        """Like :meth:`upsert`, but for an already deduplicated batch, which saves a shuffle."""
        keyed_df = df.withColumn(_KEY_COLUMN, self._key_text())
        if self._has_text_key(df):
            keyed_df = keyed_df.withColumn(self._key, F.lit(None).cast("string"))
        bucketed_df = self.journal.in_buckets(keyed_df).withColumn(
            _KEY_POSITION_COLUMN, self.journal.place()
        )
        if versions_to_compact := self.journal.outgrown():
            merged_df = bucketed_df.unionByName(
                self.journal.read(versions_to_compact).select(*bucketed_df.columns)
            )
            self.journal.replace(
                self._settle(merged_df), label, since=versions_to_compact[0].since
            )
        else:
            self.journal.append(bucketed_df, label)

    def read(self) -> DataFrame:
        """Return the current row for every key."""
        return self._current(self.journal.read())

    def read_keys(self, df: DataFrame, or_condition: Column | None = None) -> DataFrame:
        """Return the current row for each key that appears in ``df`` or meets ``or_condition``."""
        return self._current(self._matching(df, or_condition))

    def absent(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table. Expects one row per key."""
        keyed_df = df.withColumn(_KEY_COLUMN, self._key_text())
        return keyed_df.join(
            self._matching(df).select(_KEY_COLUMN), _KEY_COLUMN, "anti"
        ).drop(_KEY_COLUMN)

    def winners(self, df: DataFrame) -> DataFrame:
        """Deduplicate ``df`` by key and subkeys, keeping the first row. No-op without an order."""
        return (
            keep_first(df, [self._key, *self._subkeys], self._order)
            if self._order
            else df
        )

    def _matching(self, df: DataFrame, or_condition: Column | None = None) -> DataFrame:
        stored_df = self.journal.read()
        keys_df = df.select(self._key_text()).distinct()
        if or_condition is not None:
            requested_df = self.journal.in_buckets(keys_df).withColumn(
                "_wanted", F.lit(True)
            )
            joined_df = self._with_key(stored_df).join(
                requested_df.hint("shuffle_hash"), _KEY_COLUMN, "left"
            )
            return joined_df.where(F.col("_wanted") | or_condition).drop("_wanted")
        keys_df, metrics = materialize_with_metrics(keys_df, count=F.count("*"))
        if metrics["count"] <= MOST_PUSHED_KEYS:
            key_positions = dict(
                keys_df.select(_KEY_COLUMN, self.journal.place()).collect()
            )
            return stored_df.where(
                _position_filter([*key_positions.values()])
                & F.col(_KEY_COLUMN).isin(*key_positions)
            )
        return stored_df.join(
            self.journal.in_buckets(keys_df).hint("shuffle_hash"), _KEY_COLUMN, "semi"
        )

    def _current(self, stored_df: DataFrame) -> DataFrame:
        return self._with_key(self._settle(stored_df)).drop(
            _KEY_COLUMN, _KEY_POSITION_COLUMN
        )

    def _settle(self, stored_df: DataFrame) -> DataFrame:
        """Deduplicate rows in the files' sort order, so compaction only sorts presorted runs."""
        if not self._order or len(self.journal.versions()) < 2:
            return stored_df
        key_window = Window.partitionBy(
            _KEY_POSITION_COLUMN, _KEY_COLUMN, *self._subkeys
        ).orderBy(*self._order)
        ranked_df = stored_df.withColumn("_rank", F.row_number().over(key_window))
        return ranked_df.where("_rank = 1").drop("_rank")

    def _with_key(self, stored_df: DataFrame) -> DataFrame:
        """Restore a string key from ``_KEY_COLUMN``, the only column that stores its value."""
        if not self._has_text_key(stored_df):
            return stored_df
        decoded_key = F.substr(F.col(_KEY_COLUMN).cast("binary"), F.lit(2)).cast(
            "string"
        )
        return stored_df.withColumn(
            self._key, F.when(F.col(_KEY_COLUMN) != "", decoded_key)
        )

    def _has_text_key(self, df: DataFrame) -> bool:
        return df.schema[self._key].dataType == StringType()

    def _key_text(self) -> Column:
        encoded_key = F.concat(F.lit("="), F.col(self._key).cast("string"))
        return F.coalesce(encoded_key, F.lit("")).alias(_KEY_COLUMN)


class _BucketedJournal(Journal):
    """A bucketed journal whose bucket count is fixed by its first write."""

    @cached_property
    def _buckets(self) -> int:
        for name in self._folder.names():
            if name.startswith(_BUCKETS_MARKER):
                return int(name.removeprefix(_BUCKETS_MARKER))
        n_buckets = get_shuffle_partitions(self.spark)
        if is_local_mode(self.spark):
            n_buckets = min(n_buckets, self.spark.sparkContext.defaultParallelism)
        Folder(self.spark, f"{self.path}/{_BUCKETS_MARKER}{n_buckets}").create_file(b"")
        return n_buckets

    def in_buckets(self, df: DataFrame) -> DataFrame:
        return df.repartition(self._buckets, _KEY_COLUMN)

    def place(self) -> Column:
        return F.pmod(F.hash(_KEY_COLUMN), F.lit(self._buckets)) * 2**32 + F.hash(
            _KEY_COLUMN
        )

    def _save(self, rows: DataFrame, path: str) -> None:
        options = {**SUCCESS_MARKER_OPTIONS, "parquet.page.row.count.limit": PAGE_ROWS}
        writer = (
            rows.write.bucketBy(self._buckets, _KEY_COLUMN)
            .sortBy(_KEY_POSITION_COLUMN)
            .options(**options)
        )
        with _temporary_table_name(rows.sparkSession) as table_name:
            writer.saveAsTable(
                table_name, "parquet", path=Folder(self.spark, path).full_path()
            )

    def _load(self, version_names: Sequence[str]) -> DataFrame:
        self._schema = self._schema or super()._load(version_names[-1:]).schema
        columns_ddl = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in self._schema
        )
        path_glob = f"{self._folder.full_path()}/{{{','.join(version_names)}}}".replace(
            "'", r"\'"
        )
        with _temporary_table_name(self.spark) as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({columns_ddl}) USING parquet "
                f"CLUSTERED BY ({_KEY_COLUMN}) INTO {self._buckets} BUCKETS LOCATION '{path_glob}'"
            )
            return self.spark.table(table_name)


def _position_filter(positions: Sequence[int]) -> Column:
    if len(positions) <= _MAX_IN_LIST_SIZE:
        return F.col(_KEY_POSITION_COLUMN).isin(*positions)
    return _position_filter(positions[: len(positions) // 2]) | _position_filter(
        positions[len(positions) // 2 :]
    )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only for catalog tables. Dropping an external table keeps its files.
    """
    table_name = f"starcast_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
