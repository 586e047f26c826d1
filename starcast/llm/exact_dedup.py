"""Exact deduplication that avoids shuffling the largest duplicate groups.

Texts are duplicates if they are identical after removing ASCII whitespace; null is treated as
empty. Each group's survivor is the row with the most characters, with ties broken by smallest
``doc_id`` (nulls last). If rows still tie, exactly one is kept.

Misra-Gries sketches identify candidate heavy-hitter digests. These are counted exactly and their
survivors are broadcast, so each task resolves their duplicates locally. The remaining groups are
bounded in size and go through a regular shuffle.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starcast.llm.kernels.parcels import sum_by_key
from starcast.llm.steps import store, materialize_and_count
from starcast.llm.workers import Columns, map_batches, repartition_if_small

MAX_COUNTERS = 20_000
MIN_HEAVY_HITTER_COUNT = 16

# Maximum size, in 64-bit words, of the broadcast bitmap of ids that have duplicates.
_BITMAP_WORDS = 1 << 19
_WHITE_SPACE = " \t\n\x0b\x0c\r"


def mark_duplicates(
    docs: DataFrame,
    counters: int = MAX_COUNTERS,
    min_heavy_hitter_count: int = MIN_HEAVY_HITTER_COUNT,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per input row.

    The two tuning parameters affect only how the work is distributed; see
    :func:`find_heavy_hitter_survivors`.
    """
    digests, n_rows = materialize_and_count(
        repartition_if_small(docs).select(*_dedup_columns())
    )
    marked = _settle(
        digests,
        find_heavy_hitter_survivors(digests, n_rows, counters, min_heavy_hitter_count),
    )
    hex_digest = F.lower(F.hex("digest")).alias("text_sha256")
    return marked.select("doc_id", "keep_id", "group_size", "kept", hex_digest)


def drop_exact_duplicates(
    docs: DataFrame,
    counters: int = MAX_COUNTERS,
    min_heavy_hitter_count: int = MIN_HEAVY_HITTER_COUNT,
) -> DataFrame:
    """Return the surviving row of each group, with its columns unchanged.

    Duplicates are first resolved on digests alone, and ids with duplicates are hashed into a
    bitmap. Rows not in the bitmap skip the shuffle, so few texts are shuffled. At tens of millions
    of duplicates the bitmap saturates and more rows are shuffled, but the result is the same.
    """
    digests, n_rows = materialize_and_count(
        repartition_if_small(docs).select(*_dedup_columns())
    )
    survivors = find_heavy_hitter_survivors(
        digests, n_rows, counters, min_heavy_hitter_count
    )
    bit_index = F.pmod(F.xxhash64("doc_id"), F.lit(64 * _BITMAP_WORDS))
    word = F.shiftright(bit_index, 6).alias("word")
    bit = (bit_index % 64).cast("int").alias("bit")
    duplicate_bits = (
        _settle(digests, survivors).where("group_size > 1").select(word, bit)
    )
    bitmap = store(
        duplicate_bits.groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit)) AS bits"))
    )

    wrapped = docs.select(F.struct("*").alias("row"), "doc_id", "text", word, bit)
    with_bitmap = wrapped.join(F.broadcast(bitmap), "word", "left")
    may_have_duplicates = F.expr("bit_get(coalesce(bits, 0), bit) = 1")
    candidates = _join_survivors(
        with_bitmap.where(may_have_duplicates).select("row", *_dedup_columns()),
        survivors,
    )
    ranked = candidates.where(~_is_known_duplicate()).withColumn(
        "place", F.row_number().over(_dedup_window())
    )
    unique_docs = with_bitmap.where(~may_have_duplicates)
    return unique_docs.select("row.*").union(ranked.where("place = 1").select("row.*"))


def find_heavy_hitter_survivors(
    digests: DataFrame, n_rows: int, counters: int, min_copies: int
) -> DataFrame:
    """Return ``group_size``, ``keep_id`` and ``keep_length`` for each heavy-hitter ``digest``.

    A heavy hitter has at least ``min_copies`` rows and more than ``2 / counters`` of all rows. The
    sketches undercount by less than half that fraction, so there are no false negatives, and at
    most ``counters`` digests are ever broadcast.
    """
    threshold = max(min_copies, 2 * n_rows // counters + 1)

    def build_sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        keys, counts = misra_gries(
            (batch["key"].to_numpy() for batch in batches), counters
        )
        yield {"key": keys, "count": counts}

    keyed = digests.withColumn("key", F.xxhash64("digest"))
    sketches = map_batches(
        keyed.select("key"), build_sketch, "key bigint, count bigint"
    )
    merged = sketches.groupBy("key").agg(F.sum("count").alias("at_least"))
    candidates = merged.where(F.col("at_least") >= threshold - n_rows // (counters + 1))

    survivor = F.min(F.struct(-F.col("length"), F.isnull("doc_id"), "doc_id"))
    group_stats = (
        keyed.join(F.broadcast(candidates), "key", "semi")
        .groupBy("digest")
        .agg(
            F.count("*").alias("group_size"),
            survivor.doc_id.alias("keep_id"),
            F.max("length").alias("keep_length"),
        )
    )
    return store(group_stats.where(F.col("group_size") >= threshold))


def misra_gries(
    batches: Iterable[np.ndarray], counters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a Misra-Gries sketch of at most ``counters`` keys and their estimated counts.

    Each count is underestimated by at most ``1 / (counters + 1)`` of the total number of items.
    """
    keys = np.empty(0, np.int64)
    counts = np.empty(0, np.int64)
    for batch in batches:
        keys, counts, _ = sum_by_key(
            np.append(keys, batch), np.append(counts, np.ones(len(batch)))
        )
        if len(keys) > counters:
            counts -= np.partition(counts, -counters - 1)[-counters - 1]
            keys = keys[counts > 0]
            counts = counts[counts > 0]
    return keys, counts


def _dedup_columns() -> list[Column]:
    text = normalized = F.coalesce(F.col("text").cast("string"), F.lit(""))
    for character in _WHITE_SPACE:
        normalized = F.replace(normalized, F.lit(character), F.lit(""))
    digest = F.unhex(F.sha2(normalized, 256))
    return [
        F.col("doc_id"),
        F.char_length(text).alias("length"),
        digest.alias("digest"),
    ]


def _settle(digests: DataFrame, survivors: DataFrame) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept``.

    Known duplicates of a heavy-hitter survivor are not shuffled.
    """
    with_survivors = _join_survivors(digests, survivors)
    known_duplicates = with_survivors.where(_is_known_duplicate()).withColumn(
        "kept", F.lit(False)
    )
    group_window = _dedup_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    resolved = with_survivors.where(~_is_known_duplicate()).withColumns(
        {
            "keep_id": F.first("doc_id").over(group_window),
            "group_size": F.coalesce("group_size", F.count("*").over(group_window)),
            "kept": F.row_number().over(_dedup_window()) == 1,
        }
    )
    return resolved.unionByName(known_duplicates)


def _join_survivors(digests: DataFrame, survivors: DataFrame) -> DataFrame:
    return digests.join(F.broadcast(survivors), "digest", "left")


def _is_known_duplicate() -> Column:
    return F.expr(
        "group_size IS NOT NULL AND NOT (doc_id <=> keep_id AND length <=> keep_length)"
    )


def _dedup_window() -> WindowSpec:
    return Window.partitionBy("digest").orderBy(
        F.desc("length"), F.asc_nulls_last("doc_id")
    )
