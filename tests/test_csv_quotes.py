"""Tests for multiline CSV parsing, compared with Python's CSV reader. All files are synthetic."""

import csv
import gzip
import io
import random

import pytest

from starcast.sources.csv_files import read_multiline_csv_catalog
from starcast.sources.scratch import spool
from starcast.streaming.ingest import MultilineCsvIngest
from tests.odd_tables import HEADER
from tests.support import assert_same_rows, get_physical_plan, session_settings

CSV_FRAGMENTS = [
    "a",
    "é",
    "word",
    ",",
    '"',
    '""',
    '","',
    "\n",
    "\n",
    "\r\n",
    "\n\n",
    "\r",
    " ",
    "\\",
    "NA",
]


def override_split_size(spark, split_bytes):
    conf_overrides = {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.files.maxPartitionNum": "6",
    }
    return session_settings(spark, conf_overrides)


def load(spark, input_dir, split_bytes, **options):
    with override_split_size(spark, split_bytes):
        return read_multiline_csv_catalog(spark, str(input_dir), **options)


def expected_rows(*csv_texts):
    """Yield the row ID and first two fields of each record, skipping each file's header."""
    records = [
        list(filter(None, csv.reader(io.StringIO(text, "")))) for text in csv_texts
    ]
    for row_id, fields in enumerate(
        (fields for file in records for fields in file[1:]), start=1
    ):
        values = [field.strip(" \t") for field in [*fields, ""][:2]]
        yield row_id, *(None if value in ("", "NA") else value for value in values)


def generate_csv_export(rng, num_records, line_sep):
    def make_field():
        value = "".join(rng.choices(CSV_FRAGMENTS, k=rng.choice([0, 1, 1, 3, 8, 60])))
        return (
            '"' + value.replace('"', '""') + '"'
            if set(value) & set(',"\r\n')
            else value
        )

    return line_sep.join(
        [
            HEADER,
            *(
                f"{make_field()},{make_field()},4.5,{make_field()}"
                for _ in range(num_records)
            ),
        ]
    )


@pytest.mark.parametrize("split_bytes", [7, 100, 1 << 20])
def test_records_and_row_ids_are_independent_of_split_boundaries(
    spark, tmp_path, split_bytes
):
    rng = random.Random(split_bytes)
    csv_texts = [
        generate_csv_export(rng, 40, "\n") + "\n",
        generate_csv_export(rng, 40, "\r\n\r\n"),
        HEADER,
    ]
    csv_texts.append(generate_csv_export(rng, 10, "\r\n"))
    (tmp_path / "a.csv").write_bytes(b"\xef\xbb\xbf" + csv_texts[0].encode())
    (tmp_path / "b.csv").write_bytes(b"\n" * 20 + b" \t\r\n" + csv_texts[1].encode())
    (tmp_path / "c.csv").write_bytes(csv_texts[2].encode())
    (tmp_path / "d.csv.gz").write_bytes(gzip.compress(csv_texts[3].encode()))
    (tmp_path / "e.csv").touch()
    loaded = load(spark, tmp_path, split_bytes)
    df = loaded.rows.where("rating = 4.5").select("row_id", "app", "category")
    assert_same_rows(df, expected_rows(*csv_texts))
    assert loaded.unexpected_headers.collect() == []


@pytest.mark.parametrize("split_bytes", [7, 1 << 20])
def test_streaming_ingest_preserves_records_across_splits(
    spark, output, tmp_path, split_bytes
):
    rng = random.Random(split_bytes)
    landing_dir = tmp_path / "landing"
    csv_texts = {
        "a b.csv": generate_csv_export(rng, 30, "\n") + '\nOpen,"never\nclosed',
        "b.csv": generate_csv_export(rng, 30, "\r\n\r\n"),
        "c.csv": generate_csv_export(rng, 10, "\r\n"),
        "d.csv": HEADER,
    }
    landing_dir.mkdir()
    for name, text in csv_texts.items():
        (landing_dir / name).write_bytes(text.encode())
    job = MultilineCsvIngest(output)
    with override_split_size(spark, split_bytes):
        job.start(str(landing_dir), files_per_batch=2).awaitTermination()
    expected = [
        (name, *row)
        for name, text in csv_texts.items()
        for _, *row in expected_rows(text)
    ]
    assert_same_rows(
        job.ingested.read().select("file_name", "app", "category"), expected
    )
    assert_same_rows(job.quarantine().select("app", "reason"), [("Open", "unrated")])


def test_malformed_quotes_affect_only_their_own_record(spark, tmp_path, any_size):
    # Deliberately malformed: quotes within and after a field, and one that is never closed.
    first_csv = f'{HEADER}\n5" Ruler,TOOLS\n"Two\nlines" and "more,ART\nPlain,GAME\nOpen,"never\nclosed'
    second_csv = '"Odd\nheader",Shelf\n"After\n",NEWS\n'
    (tmp_path / "a.csv").write_text(first_csv)
    (tmp_path / "b.csv").write_text(second_csv)
    loaded = load(spark, tmp_path, 9)
    expected = [
        (1, '5" Ruler', "TOOLS"),
        (2, "Two\nlines", "ART"),
        (3, "Plain", "GAME"),
        (4, "Open", "never\nclosed"),
        (5, "After\n", "NEWS"),
    ]
    assert_same_rows(loaded.rows.select("row_id", "app", "category"), expected)
    assert_same_rows(loaded.unexpected_headers, [("b.csv", '"Odd')])


def test_quote_is_treated_as_malformed_when_record_exceeds_size_limit(spark, tmp_path):
    unquoted_lines = [f"App {number}" for number in range(100)]
    lines = [HEADER, '"Be\nfore"', '"Runaway', *unquoted_lines, '5" Ruler', '"Af\nter"']
    (tmp_path / "a.csv").write_text("\n".join(lines))
    loaded = load(spark, tmp_path, 64, longest_record_bytes=500)
    expected_names = ["Be\nfore", "Runaway", *unquoted_lines, '5" Ruler', "Af\nter"]
    assert_same_rows(
        loaded.rows.select("row_id", "app"), enumerate(expected_names, start=1)
    )


def test_empty_directory_returns_no_rows(spark, tmp_path):
    loaded = load(spark, tmp_path, 100)
    assert loaded.rows.collect() == loaded.unexpected_headers.collect() == []


def test_multiline_records_are_assembled_without_shuffle(spark, tmp_path, monkeypatch):
    spooled = []

    def spool_spy(df):
        spooled.append((get_physical_plan(df), spool(df)))
        return spooled[-1][1]

    monkeypatch.setattr("starcast.sources.csv_files.spool", spool_spy)
    text = "\n".join(
        [HEADER, *(f'"App\nnumber\n{number}",TOOLS' for number in range(1000))]
    )
    (tmp_path / "a.csv").write_text(text)
    result_df = load(spark, tmp_path, 8000).rows
    assert_same_rows(result_df.select("row_id", "app", "category"), expected_rows(text))
    ((plan, spooled_df),) = spooled
    assert "Exchange" not in plan
    assert spooled_df.count() < 1020


def test_records_and_unclosed_quotes_can_span_arrow_batches(spark, tmp_path):
    text = generate_csv_export(random.Random(5), 60, "\r\n")
    lines = [
        '"Runaway',
        *(f"App {number}" for number in range(300)),
        "",
        '5" Ruler',
        '"Af\nter"',
    ]
    (tmp_path / "a.csv").write_bytes(b"\n" * 9 + text.encode())
    (tmp_path / "b.csv").write_text("\n".join(['"Odd\nheader"', *lines]))
    expected = list(expected_rows(text, "\n".join([HEADER, "Runaway", *lines[1:]])))
    for batch_size in "4", "10000":
        with session_settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}
        ):
            loaded = load(spark, tmp_path, 1 << 20, longest_record_bytes=2000)
        assert_same_rows(loaded.rows.select("row_id", "app", "category"), expected)
        assert_same_rows(loaded.unexpected_headers, [("b.csv", '"Odd')])
