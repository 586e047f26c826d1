"""Shared fixtures for the Spark session and input tables."""

import inspect
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, Row, SparkSession

from starcast.operators.joins import BROADCAST_LIMIT_SETTING
from starcast.session import build_session, small_table
from starcast.sources.table import Output
from tests.odd_tables import SCHEMAS, write_edge_case_tables, write_tables
from tests.support import get_sample_data_dir, session_settings


class JobRun(NamedTuple):
    """The input directory, collected result and output directory of a job run."""

    data_dir: str
    columns: list[str]
    rows: list[Row]
    output: Output


def pytest_configure(config: pytest.Config) -> None:
    config.addinivalue_line(
        "markers", "job(function, tables): the job behind the fixture `run`"
    )


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    """Run tests marked ``job`` last so that their background jobs have time to finish."""
    items.sort(key=lambda item: item.get_closest_marker("job") is not None)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # On small tables, JIT-optimizing each query's generated code takes longer than running it.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.leafNodeDefaultParallelism": "2",
        # Use a large UTC offset to expose date logic that depends on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("starcast-tests", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session", autouse=True)
def background_jobs(
    request, spark, odd_data, tmp_path_factory
) -> Iterator[dict[tuple, Future]]:
    """Run the jobs from all ``job`` markers concurrently, as each is mostly idle on small tables."""
    data_dirs = {
        "odd": odd_data,
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }
    # A separate session isolates the jobs from settings changed by other tests.
    session = spark.newSession()

    def run_job(job: Callable[..., DataFrame], dataset_name: str) -> JobRun:
        data_dir = data_dirs.get(dataset_name) or get_sample_data_dir(dataset_name)
        output = Output(session)
        writes_output = "output_dir" in inspect.signature(job).parameters
        result_df = (
            job(session, data_dir, output.path)
            if writes_output
            else job(session, data_dir)
        )
        return JobRun(data_dir, result_df.columns, result_df.collect(), output)

    job_specs = [
        marker.args
        for item in request.session.items
        for marker in item.iter_markers("job")
    ]
    pool = ThreadPoolExecutor(4)
    yield {spec: pool.submit(run_job, *spec) for spec in dict.fromkeys(job_specs)}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(request: pytest.FixtureRequest, background_jobs: dict[tuple, Future]) -> JobRun:
    """Return the result of the job specified by the test's ``job`` marker."""
    return background_jobs[request.node.get_closest_marker("job").args].result()


@pytest.fixture
def output(spark: SparkSession, tmp_path) -> Output:
    return Output(spark, str(tmp_path / "output"))


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from tuples and a schema."""
    return partial(small_table, spark)


@pytest.fixture(scope="session")
def input_table(spark: SparkSession) -> Callable[[str, Iterable[dict]], DataFrame]:
    """Return a factory that builds a named input table from dictionaries."""
    return lambda name, rows: spark.createDataFrame(
        pa.Table.from_pylist(list(rows), SCHEMAS[name])
    )


@pytest.fixture
def many_tasks(spark: SparkSession) -> Iterator[None]:
    """Force large-input code paths on small inputs: many splits, many tasks, no broadcasts."""
    settings = {
        BROADCAST_LIMIT_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "8192",
        "spark.sql.files.openCostInBytes": "1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(params=["one_task", "many_tasks"])
def any_size(request: pytest.FixtureRequest) -> None:
    """Parametrize a test over the small-input and large-input code paths."""
    if request.param == "many_tasks":
        request.getfixturevalue("many_tasks")
