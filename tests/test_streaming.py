"""Tests that streaming output is unaffected by arrival order, duplicate delivery and restarts."""

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starcast.catalog.predictions import fit_catalog_model
from starcast.plans.common import read_clean_catalog
from starcast.plans.replaying import (
    stream_csv_ingest,
    stream_daily_audit,
    stream_scoring,
)
from starcast.sources.feed import land_updates, stream_updates
from starcast.sources.inputs import read_updates
from starcast.sources.table import Output
from starcast.streaming.ingest import CsvIngest, FirstRatedListings, MultilineCsvIngest
from starcast.streaming.monitoring import DailyAudit, DailyError
from starcast.streaming.runner import STATE_STORE_SETTINGS, AppendedTable
from starcast.streaming.scoring import FeedScoring, LiveCategoryEffects
from tests import brute_force
from tests.odd_tables import HEADER, SCHEMAS, update, write_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    simulate_interrupted_write,
    session_settings,
    fetch_sql_records,
)

# (job class, reference SQL query name, tables whose last write is interrupted by the crash)
CRASH_SCENARIOS = [
    (DailyAudit, "stream_daily_audit", []),
    (DailyAudit, "stream_daily_audit", ["daily_audit"]),
    (DailyError, "stream_daily_error", []),
    (FeedScoring, "stream_scoring", []),
    (FeedScoring, "stream_scoring", ["scored_listings"]),
    (FirstRatedListings, "stream_first_rated", []),
    (LiveCategoryEffects, "stream_category_effects", []),
    (
        LiveCategoryEffects,
        "stream_category_effects",
        ["category_effects", "rating_counts"],
    ),
]


@pytest.fixture(scope="module")
def model(spark, odd_data):
    return fit_catalog_model(read_clean_catalog(spark, odd_data))


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


def drop_last_batch_log_entry(output, log_glob="progress/*/commits"):
    """Delete a log's latest batch entry to simulate a crash just before Spark wrote it."""
    (log_dir,) = Path(output.path).glob(log_glob)
    last_batch_id = max(int(entry.name) for entry in log_dir.glob("[0-9]*"))
    (log_dir / str(last_batch_id)).unlink()
    (log_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("kind", "statement", "lost"),
    CRASH_SCENARIOS,
    ids=[" without ".join([s, *lost]) for _, s, lost in CRASH_SCENARIOS],
)
def test_feed_job_recovers_from_crash(
    spark, odd_data, output, model, kind, statement, lost
):
    landing_dir = f"{output.path}/landing"
    updates_df = read_updates(spark, odd_data)

    def run_job():
        job = kind(output, model) if kind in (DailyError, FeedScoring) else kind(output)
        job.start(
            stream_updates(spark, landing_dir, files_per_batch=1)
        ).awaitTermination()
        return job

    # The batches overlap and ignore event time, producing late, out-of-order and duplicate updates.
    land_updates(updates_df.where("pmod(update_id, 4) = 3"), landing_dir)
    land_updates(updates_df.where("pmod(update_id, 4) >= 2"), landing_dir)
    run_job()
    drop_last_batch_log_entry(output)
    for table_name in lost:
        if kind is FeedScoring:
            drop_last_batch_log_entry(output, f"{table_name}/_spark_metadata")
        else:
            simulate_interrupted_write(output.journal(table_name))
    land_updates(updates_df.where("pmod(update_id, 4) != 2"), landing_dir)
    assert_matches_sql(run_job().read(), statement, odd_data)
    assert not any(spark.conf.get(key, None) for key in STATE_STORE_SETTINGS)


def test_newer_listing_fully_retracts_previous_version(spark, input_table, output):
    landing_dir = f"{output.path}/landing"
    job = LiveCategoryEffects(output)

    def process_updates(*updates):
        land_updates(input_table("listing_updates", updates), landing_dir)
        job.start(stream_updates(spark, landing_dir)).awaitTermination()
        return job.read()

    outlier = update(1, "A", 0, 0, category="JUNK", rating=1e30)
    assert process_updates(outlier, update(2, "B", 0, 0, rating=1e30)).count() == 2
    corrected_df = process_updates(
        update(3, "A", 1, 1, rating=3.0), update(4, "B", 1, 1, rating=4.0)
    )
    assert_same_rows(corrected_df, [("TOOLS", 2, 3.5, 0.0)])


def test_latest_listing_is_selected_by_exact_timestamp_and_id(
    spark, input_table, output
):
    landing_dir = f"{output.path}/landing"
    job = LiveCategoryEffects(output)
    special_chars = 'a "b"\n{c}\\ \x00\U0001f600'
    older = [
        update(2**62, "A", 0, 5),
        update(9, None, 0, None),
        update(-2, "", 0, -600_000),
    ]
    newer = [
        update(2**62 + 1, "A", 0, 5),
        update(-9, None, 0, -600_000),
        update(-1, "", 0, 0),
    ]
    for rows in [
        row | {"category": special_chars, "rating": 0.1 + 0.2} for row in newer
    ], older:
        land_updates(input_table("listing_updates", rows), landing_dir)
        job.start(stream_updates(spark, landing_dir)).awaitTermination()
    assert job.counts.read().collect() == [(special_chars, 0.1 + 0.2, 3)]


def test_state_store_access_per_batch_is_independent_of_state_size(
    spark, input_table, tmp_path
):
    def measure_state_access(num_stored_apps):
        output = Output(spark, str(tmp_path / str(num_stored_apps)))
        landing_dir = f"{output.path}/landing"
        job = LiveCategoryEffects(output)
        for hour, num_apps in enumerate([num_stored_apps, 10]):
            template_df = input_table(
                "listing_updates", [update(hour, "A", hour, hour, rating=hour)]
            )
            updates_df = template_df.withColumn(
                "update_id", F.expr(f"explode(sequence(1L, {num_apps}))")
            )
            land_updates(
                updates_df.withColumn("app", F.col("update_id").cast("string")),
                landing_dir,
            )
            query = job.start(stream_updates(spark, landing_dir))
            query.awaitTermination()
        assert_same_rows(
            job.counts.read(),
            [("TOOLS", 0.0, num_stored_apps - 10), ("TOOLS", 1.0, 10)],
        )
        state_operators = query.lastProgress.stateOperators
        assert {op.numRowsTotal for op in state_operators} == {num_stored_apps}
        return [
            (op.numRowsUpdated, op.customMetrics["rocksdbGetCount"])
            for op in state_operators
        ]

    small_state_metrics, large_state_metrics = map(
        measure_state_access, (10_000, 1_000_000)
    )
    assert small_state_metrics == large_state_metrics
    assert all(writes == 10 <= reads <= 30 for writes, reads in large_state_metrics)


def test_stream_scoring_supports_model_too_large_to_broadcast(
    spark, odd_data, output, many_tasks
):
    assert_matches_sql(
        stream_scoring(spark, odd_data, output.path, 1), "stream_scoring", odd_data
    )


def test_file_sink_log_entry_count_stays_bounded(spark, output, tmp_path):
    schema = spark.range(0).schema
    table = AppendedTable(output, "numbers", schema)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def ingest_and_count_log_entries(file_ids):
        for file_id in file_ids:
            pq.write_table(
                pa.table({"id": [file_id]}), landing_dir / f"{file_id}.parquet"
            )
        reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
        table.follow(reader.parquet(str(landing_dir))).awaitTermination()
        # Add an uncommitted file that a reader would pick up if it listed the directory.
        pq.write_table(pa.table({"id": [-1]}), f"{table.path}/part-stray.parquet")
        assert_same_rows(spark.read.parquet(table.path), zip(range(file_ids.stop)))
        return len(list(Path(table.path).glob("_spark_metadata/[0-9]*")))

    # By default, Spark retains log entries for the last 100 batches and the last 10 minutes.
    short_retention_conf = {
        "spark.sql.streaming.minBatchesToRetain": "2",
        "spark.sql.streaming.fileSink.log.compactInterval": "3",
        "spark.sql.streaming.fileSink.log.cleanupDelay": "0",
    }
    with session_settings(spark, short_retention_conf):
        assert (
            ingest_and_count_log_entries(range(6))
            == ingest_and_count_log_entries(range(6, 24))
            < 6
        )


def test_csv_ingest_counts_every_row_of_every_file(spark, odd_data, tmp_path, any_size):
    lines = brute_force.read_table(odd_data, "export_lines")
    data_dir = write_tables(
        tmp_path, app_listings=brute_force.parse_csv_listings(lines)
    )
    file_by_row_id = {
        record["row_id"]: record["file_name"]
        for record in brute_force.parse_csv_records(lines)
    }
    valid_counts, rated_counts = (
        Counter(
            file_by_row_id[row["row_id"]] for row in fetch_sql_records(name, data_dir)
        )
        for name in ("checked_listings", "rated_listings")
    )
    expected = [
        (
            name,
            n,
            n - valid_counts[name],
            valid_counts[name] - rated_counts[name],
            rated_counts[name],
        )
        for name, n in Counter(file_by_row_id.values()).items()
    ]
    assert_same_rows(stream_csv_ingest(spark, odd_data), expected)


@pytest.mark.parametrize("committed", [False, True])
def test_csv_ingest_recovers_from_crash_before_or_after_sink_commit(
    output, tmp_path, committed
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def run_job():
        job = CsvIngest(output)
        job.start(str(landing_dir)).awaitTermination()
        return job

    assert run_job().read().collect() == []
    # Synthetic rows: one rated, one unrated and one corrupt.
    csv_text = f"{HEADER}\nA,TOOLS,4.0\nB,TOOLS,NaN\nC,TOOLS,4.0,1,1M,Free\n"
    (landing_dir / "b.csv").write_text(csv_text)
    crashed_job = run_job()
    drop_last_batch_log_entry(output)
    if not committed:
        drop_last_batch_log_entry(output, "ingested/_spark_metadata")
    row_counts = crashed_job.rated_rows().count(), crashed_job.quarantine().count()
    assert row_counts == ((1, 2) if committed else (0, 0))
    (landing_dir / "a.csv").write_text(csv_text)
    job = run_job()
    assert_same_rows(job.read(), [("a.csv", 3, 1, 1, 1), ("b.csv", 3, 1, 1, 1)])
    reasons_df = job.quarantine().select("app", "reason").distinct()
    assert_same_rows(reasons_df, [("B", "unrated"), ("C", "installs_text")])


@pytest.mark.parametrize("steps_undone", [1, 2, 3])
def test_multiline_ingest_recovers_from_crash_between_commits(
    output, tmp_path, steps_undone
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def run_job():
        job = MultilineCsvIngest(output)
        job.start(str(landing_dir)).awaitTermination()
        return job

    # Synthetic rows: one rated, one unrated and one corrupt.
    csv_text = (
        f'{HEADER}\n"A\na",TOOLS,4.0\n"B\n\nb",TOOLS,NaN\nC,TOOLS,4.0,1,1M,Free\n'
    )
    (landing_dir / "b.csv").write_text(csv_text)
    run_job()
    logs_newest_first = (
        "progress/parsed/commits",
        "progress/ingested/commits",
        "ingested/_spark_metadata",
    )
    for log in logs_newest_first[:steps_undone]:
        drop_last_batch_log_entry(output, log)
    (landing_dir / "a.csv").write_text(csv_text)
    job = run_job()
    assert_same_rows(job.read(), [("a.csv", 3, 1, 1, 1), ("b.csv", 3, 1, 1, 1)])
    assert_same_rows(job.rated_rows().select("app"), [("A\na",)] * 2)


def test_multiline_ingest_staging_file_count_stays_constant(output, tmp_path):
    landing_dir = tmp_path / "landing"
    job = MultilineCsvIngest(output)
    landing_dir.mkdir()

    def ingest_and_count_staging_entries(file_ids):
        for file_id in file_ids:
            # Synthetic row with a newline in the app name.
            (landing_dir / f"{file_id}.csv").write_text(
                f'{HEADER}\n"A\n{file_id}",TOOLS,4.0\n'
            )
        job.start(str(landing_dir), files_per_batch=1).awaitTermination()
        expected = [(f"A\n{file_id}",) for file_id in range(file_ids.stop)]
        assert_same_rows(job.rated_rows().select("app"), expected)
        return len(list(Path(job.parsed.path).rglob("*")))

    assert ingest_and_count_staging_entries(
        range(1)
    ) == ingest_and_count_staging_entries(range(1, 5))


def write_input_file(data_dir, table_name, file_stem, rows):
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, SCHEMAS[table_name]),
        table_dir / f"{file_stem}.parquet",
    )


def test_rerun_ingests_only_new_csv_files(spark, output, tmp_path, monkeypatch):
    def ingest_file(file_name, first_line_id):
        numbered_lines = enumerate([HEADER, "A,TOOLS,4.0"], first_line_id)
        lines = [
            {"line_id": n, "file_name": file_name, "line_text": text}
            for n, text in numbered_lines
        ]
        write_input_file(tmp_path, "export_lines", first_line_id, lines)
        return stream_csv_ingest(spark, str(tmp_path), output.path).select(
            "file_name", "n_rows"
        )

    special_char_name = "_a b+c%20=d/[e]*.csv"
    assert_same_rows(ingest_file(special_char_name, 0), [(special_char_name, 1)])
    monkeypatch.setattr("starcast.sources.table.__version__", "next")
    assert_same_rows(ingest_file(special_char_name, 0), [(special_char_name, 1)])
    assert_same_rows(ingest_file("b.csv", 10), [(special_char_name, 1), ("b.csv", 1)])


def test_rerun_ingests_only_new_updates_and_keeps_ids_in_state(
    spark, output, tmp_path, monkeypatch
):
    def ingest_updates(*update_ids):
        write_input_file(
            tmp_path,
            "listing_updates",
            update_ids[0],
            [update(n, "A", n, 0) for n in update_ids],
        )
        (audit_row,) = stream_daily_audit(
            spark, str(tmp_path), output.path, batches=1
        ).collect()
        return audit_row.n, spark.read.parquet(f"{output.path}/landing").count()

    assert ingest_updates(1, 3) == (2, 2)
    monkeypatch.setattr("starcast.sources.table.__version__", "next")
    assert ingest_updates(1, 3) == (2, 2)
    assert ingest_updates(2, 3) == (3, 3)
    state_df = spark.read.format("statestore").load(
        f"{output.path}/progress/daily_audit"
    )
    assert_same_rows(state_df.select("key.*"), [(1,), (2,), (3,)])
