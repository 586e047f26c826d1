"""Helpers for comparing results."""

import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import product
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from starcast.plans import sql
from starcast.sources.folders import SUCCESS_MARKER
from starcast.sources.journal import Journal
from starcast.sources.table import Output, Table

INPUT_TABLES = ("app_listings", "export_lines", "listing_updates", "row_picks")


def get_sample_data_dir(scale: str = "sf0.001") -> str:
    """Return the sample data directory for the given scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def parametrize_job_runs(
    jobs: Iterable[Callable], datasets: Iterable[str]
) -> pytest.MarkDecorator:
    """Parametrize a test with one ``run`` per job and dataset, passing the job name as ``name``."""
    cases = [
        pytest.param(
            job.__name__,
            id=f"{dataset}-{job.__name__}",
            marks=pytest.mark.job(job, dataset),
        )
        for dataset, job in product(datasets, jobs)
    ]
    return pytest.mark.parametrize("name", cases)


def fetch_sql_result(query_name: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run the named SQL query in DuckDB and return its columns and rows."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.sql(sql.render_statement(query_name))
        return result.columns, [
            tuple(map(_as_spark_gives_it, row)) for row in result.fetchall()
        ]


def fetch_sql_records(query_name: str, data_dir: str) -> list[dict]:
    """Return the rows of the named SQL query as dictionaries."""
    columns, rows = fetch_sql_result(query_name, data_dir)
    return [dict(zip(columns, row)) for row in rows]


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns and rows as the named SQL query."""
    columns, rows = fetch_sql_result(query_name, data_dir)
    assert df.columns == columns
    assert_same_rows(df, rows)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match in any order, comparing floats within ``tolerance``."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(row, expected_row, tolerance), f"{row} is not {expected_row}"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def simulate_interrupted_write(table: Table | Journal) -> None:
    """Delete the success marker to simulate a crash just before the last write completed."""
    subdir = table.versions()[-1].name if isinstance(table, Journal) else "."
    Path(table.path, subdir, SUCCESS_MARKER).unlink()


def list_data_files(output: Output) -> set[Path]:
    """Return the data files of the tables in a folder. Every write generates new file names."""
    return set(Path(output.path).glob("*/part-*"))


def find_tables_written_since(files_before: set[Path], output: Output) -> set[str]:
    """Return the names of the tables written since a :func:`list_data_files` snapshot."""
    return {
        data_file.parent.name for data_file in list_data_files(output) - files_before
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_rows_scanned(df: DataFrame) -> int:
    """Execute a DataFrame and return the total number of rows read by its Parquet scans."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    nodes = (leaves.apply(index) for index in range(leaves.size()))
    scans = (node for node in nodes if node.nodeName().startswith("Scan parquet"))
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def _as_spark_gives_it(value: object) -> object:
    """Convert UTC timestamps from the SQL queries to local time, as Spark returns them."""
    if isinstance(value, datetime):
        return value.replace(tzinfo=UTC).astimezone().replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    def is_finite_float(value: object) -> bool:
        return isinstance(value, float) and math.isfinite(value)

    exact_values = ["" if is_finite_float(value) else repr(value) for value in row]
    return exact_values, [round(value, 7) for value in row if is_finite_float(value)]


def _is_close(value: object, other: object, tolerance: float) -> bool:
    if isinstance(value, (list, tuple)) and isinstance(other, (list, tuple)):
        pairs = zip(value, other)
        return len(value) == len(other) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(value, float) and isinstance(other, float):
        both_nan = math.isnan(value) and math.isnan(other)
        return both_nan or math.isclose(
            value, other, rel_tol=tolerance, abs_tol=tolerance
        )
    return value == other
