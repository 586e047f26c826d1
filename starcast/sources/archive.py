"""CSV files archived as a table of lines: ``file_name``, ``line_id`` and ``line_text``.

A file's header is the line with the lowest ``line_id``. Embedded line breaks are treated as spaces.
"""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.csv import extract_field, is_blank, unless_missing
from starcast.functions.labels import all_matching_labels
from starcast.functions.numbers import to_decimal
from starcast.functions.text import replace_chars
from starcast.operators.joins import Lookup, join_lookups
from starcast.operators.ordering import number_rows
from starcast.schema import CSV_HEADINGS, LISTING_COLUMNS
from starcast.sources.csv_files import (
    FILE_PARTITION_COLUMN,
    csv_file_names,
    with_fields,
)
from starcast.sources.folders import SUCCESS_MARKER_OPTIONS, SUCCESS_MARKER, Folder
from starcast.sources.scratch import spool

NUMERIC_COLUMNS = ("rating", "reviews")

_FILE_ORDER = ("file_name", "line_id")

# ``monotonically_increasing_id`` stores the row number within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 2**33


def unpack(lines_df: DataFrame, folder: str) -> None:
    """Extract the archived files into a new folder.

    Each task writes only its own partition, so a large file is split into several part files. Each
    part is a standalone CSV file: parts without the original header get the standard one.
    """
    sorted_df = _with_header_flag(lines_df).orderBy(*_FILE_ORDER)
    indexed_df = sorted_df.withColumn("tick", F.monotonically_increasing_id())
    line = F.col("line_text")
    is_header = F.col("is_header")
    standard_header = F.lit(",".join(CSV_HEADINGS.values()))
    output_lines = (
        # Quote a blank header so readers don't skip it and treat the first record as the header.
        F.when(is_header, F.array(F.when(is_blank(line), '""').otherwise(line)))
        .when(F.col("tick") % _IDS_PER_PARTITION == 0, F.array(standard_header, line))
        .otherwise(F.array(line))
    )
    (
        indexed_df.select(
            F.col("file_name").alias(FILE_PARTITION_COLUMN),
            "tick",
            F.posexplode(output_lines),
        )
        .sortWithinPartitions(FILE_PARTITION_COLUMN, "tick", "pos")
        .select(FILE_PARTITION_COLUMN, "col")
        .write.partitionBy(FILE_PARTITION_COLUMN)
        .options(**SUCCESS_MARKER_OPTIONS)
        .text(folder)
    )


def unpack_once(lines_df: DataFrame, parent_dir: str, label: str) -> str:
    """Extract the archive under ``parent_dir`` if no earlier run has, and return its folder.

    ``label`` identifies the archive. Incomplete folders left by interrupted runs are ignored.
    """
    parent_folder = Folder(lines_df.sparkSession, parent_dir)
    attempts = [name for name in parent_folder.names() if name.startswith(f"{label}-")]
    completed = next(
        (name for name in attempts if parent_folder.holds(f"{name}/{SUCCESS_MARKER}")),
        None,
    )
    folder = f"{parent_dir}/{completed or f'{label}-{len(attempts) + 1}'}"
    if not completed:
        unpack(lines_df, folder)
    return folder


def land_new_files(lines_df: DataFrame, landing_dir: str) -> None:
    """Stage archived files whose names are not yet in ``landing_dir``, then move them in together."""
    spark = lines_df.sparkSession
    delivery_id = uuid.uuid4().hex
    if Folder(spark, landing_dir).exists():
        landed_df = csv_file_names(spark, landing_dir).withColumn("landed", F.lit(True))
        lines_df = join_lookups(lines_df, Lookup.of(landed_df, ["file_name"])).where(
            "landed IS NULL"
        )
        if lines_df.isEmpty():
            return
    staging_dir = f"{landing_dir}-staging/{delivery_id}"
    unpack(lines_df, staging_dir)
    Folder(spark, staging_dir).move_to(f"{landing_dir}/{delivery_id}")


def find_malformed_records(lines_df: DataFrame) -> DataFrame:
    """Return one row for each schema violation in each record.

    ``row_id`` matches the ID assigned to the record on load. ``file_name`` and ``line_id`` identify
    the source line.
    """
    fields = F.col("fields")
    n_fields = F.size(fields)
    violations = {
        "too_few_fields": n_fields < len(LISTING_COLUMNS),
        "too_many_fields": n_fields > len(LISTING_COLUMNS),
    }
    for name in NUMERIC_COLUMNS:
        raw_value = extract_field(fields, LISTING_COLUMNS.index(name))
        violations[f"bad_{name}"] = (
            unless_missing(raw_value).isNotNull() & to_decimal(raw_value).isNull()
        )

    records_df = _with_header_flag(lines_df).where(
        ~F.col("is_header") & ~is_blank(F.col("line_text"))
    )
    # Sorting reads its input twice, so validate the lines first and sort only the results.
    validated_df = with_fields(records_df).select(
        *_FILE_ORDER,
        n_fields.alias("n_fields"),
        all_matching_labels(violations).alias("problems"),
    )
    return number_rows(spool(validated_df), _FILE_ORDER, "row_id").select(
        "row_id", F.explode("problems").alias("problem"), *_FILE_ORDER, "n_fields"
    )


def _with_header_flag(lines_df: DataFrame) -> DataFrame:
    headers_df = lines_df.groupBy("file_name").agg(F.min("line_id").alias("header_id"))
    return join_lookups(lines_df, Lookup.of(headers_df, ["file_name"])).select(
        *_FILE_ORDER,
        replace_chars(F.col("line_text"), "\r\n", " ").alias("line_text"),
        F.expr("line_id = header_id AS is_header"),
    )
