"""Compression-based language identification: predict the language that compresses a text best."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm.kernels.ragged import Ragged
from starcast.llm.steps import store
from starcast.llm.workers import make_column_udf, repartition_if_small, sanitize_text
from starcast.operators.joins import Lookup, join_lookups
from starcast.sources.scratch import materialize_with_metrics
from starcast.sources.table import Table

UNDETERMINED = "und"
MIN_MARGIN = 0.01
# Maximum total size of the dictionaries in a single broadcast.
GROUP_BYTES = 8 << 20

_COMPRESSION_LEVEL = 6
# Shorter matches occur by chance in every language, and cost about as much as they save.
_MIN_MATCH = 5
# Compress in independent windows, or a long text would match itself instead of the dictionary.
_WINDOW_BYTES = 4096
_LETTER_PATTERN = r"\p{L}"
_RANKING_SCHEMA = "array<struct<size: bigint, lang: string>>"


@dataclass(frozen=True)
class LanguageDictionaries:
    """One text ``sample`` per ``lang``, used as a raw-content Zstandard dictionary."""

    samples: DataFrame
    count: int
    largest_bytes: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        docs_per_language: int = 512,
        dictionary_bytes: int = 128 << 10,
    ) -> "LanguageDictionaries":
        """Build one dictionary per language from rows with a ``lang`` and a letter in ``text``.

        Supports any number of languages. Up to ``docs_per_language`` documents are sampled by hash.
        Each contributes an excerpt from a pseudorandom offset, limited to an equal share of
        ``dictionary_bytes``.
        """
        if not 2 * docs_per_language <= dictionary_bytes <= GROUP_BYTES:
            raise ValueError(
                f"a dictionary has two bytes per document, and at most {GROUP_BYTES}"
            )
        labelled = docs.select("doc_id", F.col("lang").cast("string"), "text").where(
            F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
        )
        doc_counts = Lookup.of(
            labelled.groupBy("lang").agg(F.count("*").alias("n_docs")), ["lang"]
        )

        doc_hash = F.xxhash64("doc_id", "text")
        excerpt_size = F.expr(
            f"int({dictionary_bytes} div least(n_docs, {docs_per_language})) - 1"
        )
        max_offset = F.greatest(F.char_length("text") - excerpt_size, F.lit(0))
        start = (F.pmod(F.shiftright(doc_hash, 32), max_offset + 1) + 1).cast("int")
        lowercased = F.lower(F.substring(sanitize_text(), start, excerpt_size)).cast(
            "binary"
        )
        excerpt = (
            F.substring(lowercased, 1, excerpt_size).cast("string").alias("excerpt")
        )
        # Sample about twice the documents needed, to bound the rows shuffled to each language's task.
        sampled = join_lookups(labelled, doc_counts).where(
            F.pmod(doc_hash, "n_docs") < 2 * docs_per_language
        )
        excerpts = sampled.groupBy("lang", excerpt).agg(F.min(doc_hash).alias("draw"))
        sorted_excerpts = F.sort_array(F.collect_list(F.struct("draw", "excerpt")))[
            "excerpt"
        ]
        sample = F.array_join(
            F.slice(sorted_excerpts, 1, docs_per_language), "\n"
        ).cast("binary")
        return cls._of(excerpts.groupBy("lang").agg(sample.alias("sample")))

    def save(self, table: Table) -> None:
        """Write one row per language."""
        table.replace(self.samples)

    @classmethod
    def load(cls, table: Table) -> "LanguageDictionaries":
        """Read saved dictionaries."""
        return cls._of(table.read())

    def standings(self, docs: DataFrame) -> DataFrame:
        """Return each document as a ``row`` struct with its ``text`` and two ``best`` languages.

        Dictionaries are broadcast in groups of bounded size. Intermediate rankings are materialized
        between groups, so a worker never holds more than one group in memory.
        """
        spark = docs.sparkSession
        df = repartition_if_small(docs).select(F.struct("*").alias("row"))
        text = sanitize_text("row.text")
        for group_idx, (group, is_last) in enumerate(self._groups()):
            broadcast_group = spark.sparkContext.broadcast(group)
            top_two = _get_top_two_languages(spark, broadcast_group, text)
            if group_idx:
                top_two = F.slice(F.sort_array(F.concat("best", top_two)), 1, 2)
            df = df.withColumn("best", top_two)
            if not is_last:
                df = store(df)
                broadcast_group.destroy()
        return df.select("*", text)

    @classmethod
    def _of(cls, samples: DataFrame) -> "LanguageDictionaries":
        max_bytes = F.coalesce(F.max(F.length("sample")), F.lit(1))
        materialized, metrics = materialize_with_metrics(
            samples, store, count=F.count("*"), largest_bytes=max_bytes
        )
        return cls(materialized, **metrics)

    def _groups(self) -> Iterator[tuple[dict[str | None, bytes], bool]]:
        """Yield ``(dictionaries by language, is_last)`` for each broadcast group.

        With fewer than two languages, an empty baseline dictionary is added under the key ``None``.
        """
        group_size, remaining = max(GROUP_BYTES // self.largest_bytes, 1), self.samples
        for start in range(0, max(self.count, 1), group_size):
            group = {
                lang: bytes(sample)
                for lang, sample in remaining.orderBy("lang").take(group_size)
            }
            yield group | (
                {None: b""} if self.count < 2 else {}
            ), start + group_size >= self.count
            remaining = self.samples.where(F.col("lang") > max(group, default=""))


def identify_languages(
    docs: DataFrame, dictionaries: LanguageDictionaries, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Classify each full, lowercased text by its compressed size under each dictionary. Adds:

    ``lang_pred``
        The language with the smallest compressed size, with ties broken by name. It is ``und`` if
        the text is null or contains no letters, or if no languages were fitted.
    ``margin``
        The relative size reduction over the runner-up; 0 for ``und``.
    ``score``
        A confidence from 0 to 1 that increases with the margin and equals 0.5 at a 1% margin.
    ``rejected``
        Whether the prediction is ``und`` or its margin is below ``min_margin``.

    Input columns with these names are overwritten. Duplicate rows get the same prediction, and
    empty input produces empty output.
    """
    predictions = _build_prediction_columns(dictionaries, min_margin)
    passthrough_cols = [
        F.col("row")[name].alias(name) for name in docs.drop(*predictions).columns
    ]
    prediction_cols = [column.alias(name) for name, column in predictions.items()]
    return dictionaries.standings(docs).select(*passthrough_cols, *prediction_cols)


def drop_unidentified(
    docs: DataFrame, dictionaries: LanguageDictionaries, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Drop the rows that :func:`identify_languages` rejects, leaving the columns unchanged."""
    is_rejected = _build_prediction_columns(dictionaries, min_margin)["rejected"]
    return dictionaries.standings(docs).where(~is_rejected).select("row.*")


def _build_prediction_columns(
    dictionaries: LanguageDictionaries, min_margin: float
) -> dict[str, Column]:
    is_classifiable = F.col("text").rlike(_LETTER_PATTERN) & (dictionaries.count > 0)
    best = F.get("best", 0)
    runner_up = F.get("best", 1)
    bytes_saved = F.greatest(runner_up["size"] - best["size"], F.lit(0))
    margin = F.when(is_classifiable, bytes_saved / runner_up["size"]).otherwise(0.0)
    return {
        "lang_pred": F.when(is_classifiable, best["lang"]).otherwise(UNDETERMINED),
        "score": margin / (margin + MIN_MARGIN),
        "margin": margin,
        "rejected": ~is_classifiable | (margin < min_margin),
    }


def _get_top_two_languages(
    spark: SparkSession, samples: Broadcast, text: Column
) -> Column:
    return make_column_udf(
        spark, lambda: _CompressionScorer(samples.value), _RANKING_SCHEMA
    )(text)


class _CompressionScorer:
    """Per-task scorer that returns each text's two smallest compressed sizes and their languages.

    The baseline dictionary (language ``None``) always ranks last.
    """

    def __init__(self, samples: dict[str | None, bytes]) -> None:
        self._names = pa.array(samples.keys(), pa.string())
        self._compressors = list(map(_compressor, samples.values()))

    def __call__(self, texts: pa.Array) -> pa.Array:
        lowercased = Ragged.of_bytes(pc.utf8_lower(texts))
        sizes = np.array([self._sizes(text) for text in lowercased.rows()])
        top_idx = np.argsort(
            np.where(self._names.is_null(), np.inf, sizes), kind="stable"
        )[:, :2]
        columns = np.take_along_axis(sizes, top_idx, axis=1).ravel(), self._names.take(
            top_idx.ravel()
        )
        entries = pa.StructArray.from_arrays(columns, ["size", "lang"])
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * top_idx.shape[1], entries
        )

    def _sizes(self, text: np.ndarray) -> list[int]:
        windows = [
            text[i : i + _WINDOW_BYTES] for i in range(0, len(text), _WINDOW_BYTES)
        ]
        return [
            sum(map(len, map(compressor.compress, windows)))
            for compressor in self._compressors
        ]


def _compressor(sample: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_WINDOW_BYTES,
        dict_size=128 << 10,
        min_match=_MIN_MATCH,
    )
    if not sample:
        return zstandard.ZstdCompressor(compression_params=params)
    dictionary = zstandard.ZstdCompressionDict(sample, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
