"""Tests for output tables, the shared checkpoint directory, and pre- and post-write validation."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from starcast.catalog import audit, cleaning
from starcast.catalog.subsets import SplitError, validate_row_ids
from starcast.schema import SchemaError
from starcast.sources.archive import unpack_once
from starcast.sources.folders import SUCCESS_MARKER, Folder, fingerprint
from starcast.sources.journal import Version
from starcast.sources.keyed_table import MOST_PUSHED_KEYS, PAGE_ROWS, KeyedTable
from starcast.sources.scratch import get_checkpoint_dir, spool
from tests.odd_tables import HEADER
from tests.support import (
    assert_same_rows,
    simulate_interrupted_write,
    get_physical_plan,
    count_rows_scanned,
)


def ids(df):
    return sorted(row.id for row in df.collect())


@pytest.fixture(params=["table", "journal"])
def either(request, output):
    return getattr(output, request.param)("numbers")


def test_replace_writes_plain_parquet_and_retains_previous_version(spark, output):
    table = output.table("numbers")
    table.replace(table.replace(spark.range(2)).selectExpr("id + 5 AS id"))
    assert ids(spark.read.parquet(table.path)) == [5, 6]
    assert ids(spark.read.parquet(table.path, recursiveFileLookup=True)) == [5, 6]
    (previous_version,) = Path(output.path).glob("_versions/numbers/*")
    assert ids(spark.read.parquet(str(previous_version))) == [0, 1]


def test_replace_does_not_overwrite_unmanaged_directory(spark, output):
    spark.range(2).write.parquet(f"{output.path}/theirs")
    with pytest.raises(FileExistsError):
        output.table("theirs").replace(spark.range(1))
    assert ids(output.table("theirs").read()) == [0, 1]


def test_journal_reads_latest_snapshot_and_subsequent_appends(spark, output):
    table = output.journal("numbers")
    assert not table.exists()
    table.append(spark.range(1))
    table.replace(spark.range(1, 3))
    table.append(spark.range(9, 10))
    simulate_interrupted_write(table)
    output.journal("numbers").append(spark.range(3, 4))
    output.journal("numbers").append(spark.range(4, 5), "latest")
    reopened = output.journal("numbers")
    assert (ids(reopened.read()), reopened.label()) == ([1, 2, 3, 4], "latest")


def test_failed_write_leaves_table_unchanged(spark, either):
    either.replace(spark.range(2), "good")
    failing_df = spark.range(100).where(
        F.assert_true(F.col("id") < 99, "stopped").isNull()
    )
    with pytest.raises(Exception, match="stopped"):
        either.replace(failing_df, "bad")
    assert (ids(either.read()), either.label()) == ([0, 1], "good")
    either.replace(spark.range(3), "bad")
    assert ids(either.read()) == [0, 1, 2]


def test_refresh_rebuilds_only_when_label_differs_from_last_commit(spark, either):
    either.refresh("a", lambda: spark.range(1))
    assert ids(either.refresh("a", pytest.fail)) == [0]
    assert ids(either.refresh("b", lambda: spark.range(2))) == [0, 1]
    simulate_interrupted_write(either)
    restarted = type(either)(spark, either.path)
    assert ids(restarted.refresh("b", lambda: spark.range(3))) == [0, 1, 2]


def test_missing_table_and_unsafe_label_raise_errors(spark, output, either):
    with pytest.raises(FileNotFoundError):
        either.read()
    with pytest.raises(ValueError, match="label"):
        output.journal("numbers").replace(spark.range(1), "../elsewhere")


def test_file_listing_cost_per_batch_is_independent_of_history_length(spark, output):
    def count_filesystem_calls(num_prior_batches):
        journal = output.journal(f"after_{num_prior_batches}")
        list_folder = Folder.names
        for number in range(1, num_prior_batches + 1):
            version_dir = Path(
                journal.path, Version(number, 0, 1, f"batch_{number}").name
            )
            version_dir.mkdir(parents=True)
            (version_dir / SUCCESS_MARKER).touch()
        for label in ("first", "second", "third"):
            with (
                patch.object(
                    Folder, "names", autospec=True, side_effect=list_folder
                ) as list_spy,
                patch.object(
                    Folder, "holds", autospec=True, side_effect=Folder.holds
                ) as exists_spy,
            ):
                journal.refresh(label, lambda: spark.range(1))
            assert (
                sum(len(list_folder(*call.args)) for call in list_spy.call_args_list)
                < 60
            )
            yield list_spy.call_count, exists_spy.call_count

    short_history_calls = list(count_filesystem_calls(10))
    long_history_calls = list(count_filesystem_calls(1010))
    assert short_history_calls == long_history_calls
    assert long_history_calls[1:] == [(0, 0), (0, 0)]


def test_journal_resolves_versions_across_subdirectories_and_skips_uncommitted_writes(
    output,
):
    path = output.journal("numbers").path
    committed = [
        Version(98, 0, 1, None),
        Version(9999, 1, 99, "a"),
        Version(10_099, 0, 10_000, "b"),
    ]
    uncommitted = [Version(9999, 0, 1, None), Version(10_100, 0, 1, None)]
    for version in committed + uncommitted:
        Path(path, version.name).mkdir(parents=True)
    for version in committed:
        Path(path, version.name, SUCCESS_MARKER).touch()
    assert output.journal("numbers").versions() == committed


def test_upsert_keeps_top_ranked_row_per_key(frame, output, any_size):
    table = KeyedTable(output, "best", "key", [F.desc("score")])
    max_scores = {}
    for batch in (
        [("a", 1), ("a", 5), ("", 0)],
        [("a", 3), (None, 1)],
        [(None, 2)],
    ) * 2:
        table.upsert(frame(batch, "key string, score int"))
        for key, score in batch:
            max_scores[key] = max(score, max_scores.get(key, score))
        assert_same_rows(table.read(), max_scores.items())
        assert len(table.journal.versions()) <= 3


def test_keyed_table_is_fully_compacted_only_after_change_threshold(spark, output):
    table = KeyedTable(output, "numbers", "key", [F.desc("id")])
    numbers_df = spark.range(1000).selectExpr("string(id % 400) AS key", "id")
    for start, end in [(0, 400), *((n, n + 1) for n in range(400, 405)), (405, 500)]:
        table.upsert(numbers_df.where(f"id >= {start} AND id < {end}"))
        assert table.journal.versions()[0].number == 1
        assert len(table.journal.versions()) <= 3
    table.upsert(numbers_df.where("id = 500"))
    assert len(table.journal.versions()) == 1
    assert ids(KeyedTable(output, "numbers", "key").read()) == list(range(101, 501))


@pytest.mark.parametrize("stored", [10_000, 1_000_000])
def test_key_lookup_scans_at_most_one_page_per_key(spark, output, stored):
    table = KeyedTable(output, "numbers", "key")
    numbers_df = spark.range(stored).selectExpr("string(id) AS key", "id")
    table.put(numbers_df)
    for num_keys in 10, 40:
        matched_df = table.read_keys(
            numbers_df.where(F.col("id") % (stored // num_keys) == 7)
        )
        assert ids(matched_df) == list(range(7, stored, stored // num_keys))
        assert num_keys <= count_rows_scanned(matched_df) <= num_keys * PAGE_ROWS


def test_upsert_keeps_top_ranked_row_per_subkey(frame, output):
    table = KeyedTable(output, "best", "key", [F.desc("score")], ["part"])
    for batch in [("a", 1, 5), ("a", 2, 1), ("a", 2, 2)], [
        ("a", 1, 4),
        ("a", 2, 3),
        ("b", 1, 0),
    ]:
        table.upsert(frame(batch, "key string, part int, score int"))
    assert_same_rows(
        table.read_keys(frame([("a",)], "key string")), [("a", 1, 5), ("a", 2, 3)]
    )


@pytest.mark.parametrize("most_pushed", [0, MOST_PUSHED_KEYS])
def test_keyed_table_reads_do_not_shuffle_stored_rows(
    spark, output, many_tasks, monkeypatch, most_pushed
):
    monkeypatch.setattr("starcast.sources.keyed_table.MOST_PUSHED_KEYS", most_pushed)
    table = KeyedTable(output, "numbers", "key", [F.desc("id")])
    numbers_df = spark.range(100).selectExpr("string(id) AS key", "id")
    table.upsert(numbers_df.where("id < 50"))
    table.upsert(numbers_df.where("id = 50"))
    batch_df = numbers_df.where("id IN (7, 50, 70)")
    assert (ids(table.read_keys(batch_df)), ids(table.absent(batch_df))) == (
        [7, 50],
        [70],
    )
    for result_df in table.read(), table.read_keys(batch_df), table.absent(batch_df):
        plan_nodes = [
            (line.find("- "), line)
            for line in get_physical_plan(result_df).splitlines()
        ]
        (scan_index,) = [
            index for index, (_, line) in enumerate(plan_nodes) if "FileScan" in line
        ]
        depth = plan_nodes[scan_index][0]
        for indent, line in reversed(plan_nodes[:scan_index]):
            assert indent >= depth or "Exchange" not in line
            depth = min(depth, indent)


def test_fingerprint_changes_when_files_change(spark, tmp_path):
    (tmp_path / "a.csv").write_text("one")
    original = fingerprint(spark, str(tmp_path))
    assert fingerprint(spark, str(tmp_path)) == original
    (tmp_path / "a.csv").write_text("two")
    assert fingerprint(spark, str(tmp_path)) != original


def test_archive_is_extracted_again_only_after_interruption(input_table, tmp_path):
    lines_df = input_table(
        "export_lines", [{"line_id": 1, "file_name": "a", "line_text": HEADER}]
    )
    first_path = unpack_once(lines_df, str(tmp_path), "v1")
    assert unpack_once(lines_df, str(tmp_path), "v1") == first_path
    Path(first_path, SUCCESS_MARKER).unlink()
    assert unpack_once(lines_df, str(tmp_path), "v1") != first_path


def test_intermediate_results_use_configured_checkpoint_dir(spark, tmp_path):
    configured_dir = spark.conf.get("spark.checkpoint.dir")
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    assert all(configured_dir in path for path in spool(spark.range(3)).inputFiles())
    assert configured_dir in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("step", [audit.defect_counts, cleaning.clean])
def test_schema_error_reports_missing_listing_columns(input_table, step):
    with pytest.raises(SchemaError, match="price, genres"):
        step(input_table("app_listings", []).drop("genres", "price"))


@pytest.mark.parametrize("stored", [[1], [1, 2, 2], [1, 1], [1, 2, 3]])
def test_split_validation_rejects_missing_duplicate_or_extra_rows(frame, stored):
    catalog_df = frame([(1,), (2,)], "row_id bigint")
    with pytest.raises(SplitError):
        validate_row_ids(catalog_df, frame(zip(stored), "row_id bigint"))
