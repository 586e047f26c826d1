"""Batch and streaming readers that apply the declared schema to a folder of catalog CSV files.

Each line is one record, except in the multiline readers. Blank lines between records are skipped,
and a file's first record is its header. All remaining records produce a row, even if malformed:
missing fields are null and extra fields are dropped.

A large file may be stored as part files, ``file=NAME/part-00000...``, each with its own header.
The parts are treated as a single file called ``NAME``.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from starcast.functions.csv import extract_field, is_blank, split_fields, unless_missing
from starcast.functions.numbers import to_decimal
from starcast.operators.joins import Lookup, join_lookups
from starcast.operators.ordering import running_total
from starcast.schema import CSV_HEADINGS, LISTING_COLUMNS, LISTING_SCHEMA
from starcast.sources.csv_quotes import (
    SPLIT_KEYS,
    quote_states,
    scan_lines,
    scan_splits,
)
from starcast.sources.folders import Folder, list_files
from starcast.sources.scratch import spool

FILE_PARTITION_COLUMN = "file"
MAX_RECORD_BYTES = 4 << 20

_PART_PATH_PATTERN = rf"(?s)(?:^|/){FILE_PARTITION_COLUMN}=([^/]*)/part-([0-9]+)"

# The name Spark uses in a partition path when the value is an empty string.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Field parser for each data type in the schema.
_PARSERS = {StringType(): unless_missing, DoubleType(): to_decimal}


@dataclass(frozen=True)
class CsvCatalog:
    """A folder's parsed ``rows``, and ``(file_name, header)`` for each unexpected header."""

    rows: DataFrame
    unexpected_headers: DataFrame


def read_csv_catalog(spark: SparkSession, folder: str) -> CsvCatalog:
    """Load a folder and assign a 1-based ``row_id``, ordered by file name and then by line.

    Large files are read in parallel splits without shuffling lines: a row's ID is its position in
    its split plus the row counts of all earlier splits. The lines are materialized in between,
    because two scans of the same folder may produce different splits.
    """
    text_df = spark.read.option("recursiveFileLookup", True).text(folder)
    lines_df = spool(
        _with_monotonic_id(
            _with_file_metadata(text_df).where(~is_blank(F.col("line_text")))
        )
    )
    split_stats_df = lines_df.groupBy(*SPLIT_KEYS).agg(
        F.count("*").alias("starts"),
        F.min("tick").alias("first_tick"),
        F.min_by("line_text", "tick").alias("head"),
    )
    splits = _Splits.of(split_stats_df, folder)
    records_df = splits.locate(lines_df, F.expr("tick - first_tick + 1"))
    return CsvCatalog(
        _parse_listings(records_df.where("record_no > 1"), "row_id"),
        splits.odd_headers(),
    )


def read_multiline_csv_catalog(
    spark: SparkSession, folder: str, longest_record_bytes: int = MAX_RECORD_BYTES
) -> CsvCatalog:
    """Like :func:`read_csv_catalog`, but preserve line breaks inside quoted fields.

    Records end with LF or CRLF. Large files are still read in parallel splits, and each task
    concatenates the lines of the records it reads. Only records it cannot complete are shuffled.

    A quote only opens a quoted field at the start of a field, so stray quotes elsewhere are
    harmless. An unclosed quote runs to the end of the file. Any record larger than
    ``longest_record_bytes`` is assumed to be misquoted and is parsed as one row per line.
    """
    text_df = spark.read.option("recursiveFileLookup", True).text(folder, lineSep="\n")
    records_df, splits = _assemble_records(
        _with_file_metadata(text_df), folder, longest_record_bytes
    )
    return CsvCatalog(_parse_listings(records_df, "row_id"), splits.odd_headers())


def stream_csv_lines(
    spark: SparkSession,
    folder: str,
    files_per_batch: int | None,
    line_end: str | None = None,
) -> DataFrame:
    """Stream incoming files as ``line_text``, with the ``path`` and ``offset`` of each split."""
    reader = spark.readStream.option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _with_file_metadata(reader.text(folder, lineSep=line_end))


def parse_multiline_listings(
    lines_df: DataFrame, folder: str, longest_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Parse a :func:`stream_csv_lines` micro-batch into ``file_name`` and the listing columns.

    The lines must have been split on LF only and still be in read order.
    Quotes are handled as in :func:`read_multiline_csv_catalog`.
    """
    records_df, _ = _assemble_records(lines_df, folder, longest_record_bytes)
    file_records_df = records_df.withColumns(
        _file_and_part_columns(lines_df.sparkSession, folder)
    )
    return _parse_listings(file_records_df, "file_name")


def stream_csv_listings(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``file_name`` and the listing columns from incoming files, one record per line."""

    # No built-in expression identifies a file's first line in a stream. This function is nested
    # so that it is pickled by value and executors don't need this package installed.
    def drop_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_file_id = np.zeros(1, np.int64)
        for batch in batches:
            file_ids = np.append(previous_file_id, batch["start_of"])
            yield batch.filter((file_ids[1:] == 0) | (file_ids[1:] == file_ids[:-1]))
            previous_file_id = file_ids[-1:]

    lines_df = stream_csv_lines(spark, folder, files_per_batch).where(
        ~is_blank(F.col("line_text"))
    )
    file_lines_df = lines_df.select(
        _file_and_part_columns(spark, folder)["file_name"].alias("file_name"),
        F.expr("if(offset = 0, xxhash64(path) | 1, 0) AS start_of"),
        "line_text",
    )
    return _parse_listings(
        file_lines_df.mapInArrow(drop_headers, file_lines_df.schema), "file_name"
    )


def csv_file_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct ``file_name`` in a folder without opening any files."""
    paths_df = list_files(spark, folder).selectExpr("_metadata.file_path AS path")
    return (
        paths_df.withColumns(_file_and_part_columns(spark, folder))
        .select("file_name")
        .distinct()
    )


def with_fields(lines_df: DataFrame) -> DataFrame:
    """Split ``line_text`` into ``fields``, using a generator so later filters don't recompute it."""
    return lines_df.withColumn(
        "fields", F.explode(F.array(split_fields(F.col("line_text"))))
    )


@dataclass(frozen=True)
class _Splits:
    """Each split's record offset within its file and row offset within the folder."""

    table: DataFrame

    @classmethod
    def of(cls, split_stats_df: DataFrame, folder: str) -> "_Splits":
        """Build from each split's record count (``starts``) and first line (``head``)."""
        running_count = F.sum("starts").over(
            Window.partitionBy("path").orderBy("offset")
        )
        counts_df = (
            split_stats_df.withColumn("records_before", running_count - F.col("starts"))
            .withColumn(
                "n_rows", F.expr("starts - int(records_before = 0 AND starts > 0)")
            )
            .withColumns(_file_and_part_columns(split_stats_df.sparkSession, folder))
        )
        totals_df = running_total(
            counts_df, ["file_name", "piece", *SPLIT_KEYS], "n_rows", "last_row_id"
        )
        return cls(totals_df)

    def locate(self, lines_df: DataFrame, split_record_no: Column) -> DataFrame:
        """Add ``record_no`` and ``row_id``, given each line's record number within its split."""
        joined_df = join_lookups(
            lines_df,
            Lookup.of(self.table.drop("file_name", "piece", "head"), SPLIT_KEYS),
        )
        record_no = F.col("records_before") + split_record_no
        row_id = F.expr("last_row_id - starts") + split_record_no
        return joined_df.withColumns({"record_no": record_no, "row_id": row_id})

    def odd_headers(self) -> DataFrame:
        """Return ``(file_name, header)`` for files whose first line is not the expected header."""
        headers_df = self.table.where("n_rows < starts").selectExpr(
            "file_name", "head AS line_text"
        )
        return _find_unexpected_headers(headers_df)


def _assemble_records(
    lines_df: DataFrame, folder: str, longest_record_bytes: int
) -> tuple[DataFrame, _Splits]:
    """Return the reassembled non-header records as ``(row_id, path, line_text)``, and the splits."""
    lines_df = _with_monotonic_id(lines_df).withColumn(
        "leaves", quote_states(F.col("line_text"))
    )
    numbered_df, splits = _locate_quoted(lines_df, folder)

    record_keys = ["path", "record_no"]
    n_bytes = F.octet_length("line_text") + 1
    candidates_df = numbered_df.where(
        ~F.col("whole") | (n_bytes > longest_record_bytes)
    )
    sizes_df = candidates_df.groupBy(*record_keys).agg(F.sum(n_bytes).alias("too_long"))
    oversized = Lookup.of(
        sizes_df.where(F.col("too_long") > longest_record_bytes), record_keys
    )
    if oversized.size:
        numbered_df, splits = _locate_quoted(
            _split_oversized_records(join_lookups(numbered_df, oversized)), folder
        )

    data_df = numbered_df.where("record_no > 1")
    row_keys = ("row_id", "path")
    fragments = F.sort_array(F.collect_list(F.struct("offset", "tick", "line_text")))
    merged_df = (
        data_df.where("NOT whole")
        .groupBy(*row_keys)
        .agg(F.array_join(fragments.line_text, "\n"))
    )
    records_df = data_df.where("whole").select(*row_keys, "line_text").union(merged_df)
    return records_df.withColumn("line_text", F.rtrim("line_text", F.lit("\r"))), splits


def _split_oversized_records(numbered_df: DataFrame) -> DataFrame:
    """Split ``too_long`` records into lines, ignoring their quotes, and restore the read order."""
    within_limit = F.isnull("too_long")
    line_texts = F.when(within_limit, F.array("line_text")).otherwise(
        F.split("line_text", "\n")
    )
    transitions = (
        F.when(within_limit, F.col("leaves")).otherwise(F.lit([0, 0])).alias("leaves")
    )
    lines_df = numbered_df.select(
        *SPLIT_KEYS,
        "tick",
        transitions,
        F.posexplode(line_texts).alias("pos", "line_text"),
    )
    reindexed_df = lines_df.withColumn("tick", F.col("tick") + F.col("pos"))
    return reindexed_df.repartition(*SPLIT_KEYS).sortWithinPartitions(
        *SPLIT_KEYS, "tick"
    )


def _locate_quoted(lines_df: DataFrame, folder: str) -> tuple[DataFrame, _Splits]:
    """Assign lines to records, flag complete records as ``whole`` and drop blanks between them."""
    scanned_df = spool(scan_lines(lines_df))
    splits = _Splits.of(scan_splits(scanned_df), folder)
    numbered_df = splits.locate(scanned_df, F.expr("begun[state]"))
    is_complete = F.expr("enters[state] = 0 AND leaves[0] = 0")
    return (
        numbered_df.withColumn("whole", is_complete).where("NOT (whole AND blank)"),
        splits,
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS offset",
        "value AS line_text",
    )


def _with_monotonic_id(lines_df: DataFrame) -> DataFrame:
    return lines_df.withColumn("tick", F.monotonically_increasing_id())


def _file_and_part_columns(spark: SparkSession, folder: str) -> dict[str, Column]:
    """Return expressions that derive ``file_name`` and the part number ``piece`` from ``path``."""
    root = Folder(spark, folder).full_path()
    relative_path = F.substr(_unescape(F.col("path")), F.lit(len(root) + 2))
    part_number = F.regexp_extract(relative_path, _PART_PATH_PATTERN, 2).try_cast(
        "bigint"
    )
    partition = _unescape(F.regexp_extract(relative_path, _PART_PATH_PATTERN, 1))
    name = (
        F.when(part_number.isNull(), relative_path)
        .when(partition == _HIVE_DEFAULT_PARTITION, "")
        .otherwise(partition)
    )
    return {"file_name": name, "piece": part_number}


def _unescape(path: Column) -> Column:
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def _parse_listings(records_df: DataFrame, passthrough_column: str) -> DataFrame:
    fields = F.col("fields")
    raw_columns = [
        extract_field(fields, index).alias(name)
        for index, name in enumerate(LISTING_COLUMNS)
    ]
    parsed_columns = {
        field.name: _PARSERS[field.dataType](F.col(field.name))
        for field in LISTING_SCHEMA
    }
    return (
        with_fields(records_df)
        .select(passthrough_column, *raw_columns)
        .withColumns(parsed_columns)
    )


def _find_unexpected_headers(headers_df: DataFrame) -> DataFrame:
    fields = F.col("fields")
    headings = enumerate(CSV_HEADINGS.values())
    is_expected = reduce(
        and_,
        (extract_field(fields, index) == heading for index, heading in headings),
        F.size(fields) == len(CSV_HEADINGS),
    )
    return (
        with_fields(headers_df)
        .where(~is_expected)
        .selectExpr("file_name", "line_text AS header")
    )
