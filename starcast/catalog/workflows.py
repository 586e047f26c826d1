"""End-to-end jobs that read a folder of CSV files and publish a folder of tables.

With ``multiline``, a quoted field may contain line breaks. Without it each line is a record, which
loads faster and prevents an unclosed quote from corrupting other lines.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starcast.catalog import audit, cleaning, predictions, profile
from starcast.catalog.assessment import leaderboard
from starcast.catalog.report import build_overview, publish_report
from starcast.catalog.study import (
    DEFAULT_SETTINGS,
    StudySettings,
    CheckpointedStudy,
    with_split_name,
)
from starcast.session import run_concurrently
from starcast.sources.csv_files import read_csv_catalog, read_multiline_csv_catalog
from starcast.sources.folders import fingerprint
from starcast.sources.table import Output, compute_write_fingerprint


def load(
    spark: SparkSession, csv_folder: str, output_dir: str, multiline: bool = False
) -> DataFrame:
    """Load the CSV files into a table with one row per record, and report unexpected headers."""
    return _load(csv_folder, Output(spark, output_dir), multiline)


def prepare(
    spark: SparkSession, csv_folder: str, output_dir: str, multiline: bool = False
) -> DataFrame:
    """Load, audit, clean and profile the CSV files, and return the clean catalog."""
    output = Output(spark, output_dir)
    listings = _load(csv_folder, output, multiline)
    write_fingerprint = compute_write_fingerprint(_fingerprint_raw_catalog(output))
    catalog = output.table("clean_catalog").replace(
        cleaning.clean(listings), write_fingerprint
    )
    report_builders = {
        "catalog_audit": partial(audit.defect_counts, listings),
        "rejected_rows": partial(cleaning.rejected, listings),
        "value_counts": partial(profile.frequencies, listings),
        "distinct_summary": partial(profile.distinct_totals, catalog),
        "genre_word_counts": partial(profile.genre_word_frequencies, listings, catalog),
    }

    def publish(name: str) -> None:
        output.table(name).replace(report_builders[name]())

    run_concurrently(spark, [partial(publish, name) for name in report_builders])
    return catalog


def analyse(
    spark: SparkSession,
    csv_folder: str,
    output_dir: str,
    settings: StudySettings = DEFAULT_SETTINGS,
    multiline: bool = False,
) -> DataFrame:
    """Run the full analysis on the CSV files, and return the scored catalog.

    Every stage is checkpointed as a table. A rerun reuses completed stages unless the files or the
    settings they depend on, such as the seed, have changed.
    """
    output = Output(spark, output_dir)
    listings, study = _resume_study(csv_folder, output, settings, multiline)

    def publish_audit() -> None:
        count_defects = partial(audit.defect_counts, listings)
        output.table("catalog_audit").refresh(study.input_label, count_defects)

    def publish_leaderboard() -> None:
        output.table("model_leaderboard").refresh(
            study.model_label, partial(leaderboard, study)
        )

    def publish_scores() -> DataFrame:
        scored_df = output.table("scored_catalog").refresh(
            study.model_label,
            lambda: study.published_model.score(with_split_name(study.rows)),
        )
        build_summary = partial(predictions.summary_by_category, scored_df)
        output.table("prediction_summary").refresh(study.model_label, build_summary)
        return scored_df

    return run_concurrently(
        spark, [publish_scores, publish_audit, publish_leaderboard]
    )[0]


def report(
    spark: SparkSession,
    csv_folder: str,
    output_dir: str,
    settings: StudySettings = DEFAULT_SETTINGS,
    multiline: bool = False,
) -> DataFrame:
    """Build the full report from the CSV files, and return its table sizes and figures.

    Shares its stages with :func:`analyse` and reuses completed ones in the same way.
    """
    output = Output(spark, output_dir)
    return build_overview(
        publish_report(*_resume_study(csv_folder, output, settings, multiline)), output
    )


def _resume_study(
    csv_folder: str, output: Output, settings: StudySettings, multiline: bool
) -> tuple[DataFrame, CheckpointedStudy]:
    """Return the raw listings and their study, resuming from any checkpoints for these files."""
    write_fingerprint = compute_write_fingerprint(
        fingerprint(output.spark, csv_folder), multiline
    )
    listings = _load(csv_folder, output, multiline, write_fingerprint)
    return listings, CheckpointedStudy(
        listings, _fingerprint_raw_catalog(output), output, settings
    )


def _fingerprint_raw_catalog(output: Output) -> str:
    return fingerprint(output.spark, output.table("raw_catalog").path)


def _load(
    csv_folder: str, output: Output, multiline: bool, label: str | None = None
) -> DataFrame:
    """Write ``raw_catalog`` and ``unexpected_headers``, unless both already have ``label``."""
    raw_table = output.table("raw_catalog")
    headers_table = output.table("unexpected_headers")
    if not (label and raw_table.label() == headers_table.label() == label):
        read_catalog = read_multiline_csv_catalog if multiline else read_csv_catalog
        loaded = read_catalog(output.spark, csv_folder)
        writes = [
            partial(raw_table.replace, loaded.rows, label),
            partial(headers_table.replace, loaded.unexpected_headers, label),
        ]
        run_concurrently(output.spark, writes)
    return raw_table.read()
