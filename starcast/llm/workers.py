"""Utilities for running Arrow kernels on executors: code shipping, model broadcast and batching."""

import hashlib
import io
import os
import threading
import zipfile
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path
from typing import Any, Generic, TypeVar

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import starcast
from starcast.sources.folders import Folder
from starcast.sources.scratch import new_scratch_path

# A kernel's working memory is tens of times the size of its input batch.
BATCH_BYTES = 4 << 20
MAX_MODEL_FILE_BYTES = 64 << 20
_SMALL_INPUT_BYTES = 32 << 20

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch, pa.Table)
Model = TypeVar("Model")
Columns = Mapping[str, Any]

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and malformed UTF-8 with replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        "text"
    )


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


@dataclass(frozen=True)
class ModelFile(Generic[Model]):
    """A broadcast model file that each worker deserializes once and caches across tasks."""

    build: Callable[[bytes], Model]
    digest: str
    content: Broadcast = field(compare=False)

    @classmethod
    def broadcast(
        cls, spark: SparkSession, path: str, build: Callable[[bytes], Model]
    ) -> "ModelFile[Model]":
        """Read a file on the driver and broadcast it, so executors need no local copy."""
        if Path(path).stat().st_size > MAX_MODEL_FILE_BYTES:
            raise ValueError(f"{path} is too large to broadcast")
        content = Path(path).read_bytes()
        digest = hashlib.sha256(content).hexdigest()
        return cls(build, digest, spark.sparkContext.broadcast(content))

    def load(self) -> Model:
        """Return the model, reusing the worker's cached instance and its internal caches."""
        return _load(self)


@lru_cache(maxsize=1)
def _load(file: ModelFile[Model]) -> Model:
    return file.build(file.content.value)


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it need not be installed."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        package_dir = Path(starcast.__file__).parent
        buffer = io.BytesIO()
        # If this is not a directory, the package came from an archive already submitted to Spark.
        if package_dir.is_dir():
            with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
                for module in sorted(package_dir.rglob("*.py")):
                    archive.write(module, module.relative_to(package_dir.parent))
            file = Folder(spark, f"{new_scratch_path(spark, 'starcast')}.zip")
            file.create_file(buffer.getvalue())
            file.remove_at_exit()
            sc.addPyFile(file.full_path())
        _shipped_app_ids.add(sc.applicationId)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input small enough to be a single split. Larger inputs are never shuffled."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    num_tasks = min(df.sparkSession.sparkContext.defaultParallelism, size_bytes >> 20)
    return (
        df.repartition(num_tasks)
        if num_tasks > 1 and size_bytes < _SMALL_INPUT_BYTES
        else df
    )


def split_batch(batch: Batch, max_bytes: int = BATCH_BYTES) -> Iterator[Batch]:
    """Yield consecutive slices of at most ``max_bytes``. An oversized row is yielded on its own."""
    if len(batch) > 1 and batch.nbytes > max_bytes:
        yield from split_batch(batch[: len(batch) // 2], max_bytes)
        yield from split_batch(batch[len(batch) // 2 :], max_bytes)
    elif len(batch):
        yield batch


def make_column_udf(
    spark: SparkSession,
    make_kernel: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
) -> Callable[[Column], Column]:
    """Create a single-column Arrow UDF. Each task calls ``make_kernel`` to get its kernel."""
    ship_library(spark)

    def run_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for batch in batches:
            yield from map(kernel, split_batch(batch))

    return F.arrow_udf(run_kernel, return_type)


def map_batches(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to each partition, passed as an iterator of size-limited Arrow batches.

    The kernel may yield any number of batches, each a mapping of column names to values.
    """
    ship_library(df.sparkSession)
    to_table = make_table_builder(schema)

    def run_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in kernel(
            chunk for batch in batches for chunk in split_batch(batch)
        ):
            yield from to_table(columns).to_batches()

    return df.mapInArrow(run_kernel, schema)


def make_table_builder(schema: str) -> Callable[[Columns], pa.Table]:
    """Return a function that converts named columns to an Arrow table matching a DDL ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.table(dict(columns), schema=arrow_schema)
