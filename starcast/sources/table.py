"""Output tables stored as plain Parquet directories that never expose partial writes.

Data is written to a staging directory and then moved into place. The previous version is archived::

    out/clean_catalog/                       current version, readable by any Parquet reader
    out/_versions/clean_catalog/replaced-*   previous versions

A write may include a label, an idempotency key that lets a restarted job skip completed work.
Nothing is ever deleted, and concurrent writes to a table are not supported.
"""

import hashlib
import logging
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starcast import __version__
from starcast.sources.folders import SUCCESS_MARKER_OPTIONS, SUCCESS_MARKER, Folder
from starcast.sources.journal import Journal
from starcast.sources.scratch import new_scratch_path

_FINGERPRINT_FILE = "_LABEL"

_log = logging.getLogger(__name__)


class Table:
    """A Parquet table stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._folder = Folder(spark, path)

    def replace(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table with ``rows`` and return a DataFrame over the written files.

        Raises ``FileExistsError`` if the directory contains data not written by this library.
        """
        if not self._folder.holds(_FINGERPRINT_FILE) and self._folder.names():
            raise FileExistsError(f"{self.path} holds other data")
        staging_path = self._beside("unfinished")
        rows.write.options(**SUCCESS_MARKER_OPTIONS).parquet(staging_path)
        Folder(self.spark, f"{staging_path}/{_FINGERPRINT_FILE}").create_file(
            (label or "").encode()
        )
        if self._folder.exists():
            self._folder.move_to(self._beside("replaced"))
        Folder(self.spark, staging_path).move_to(self.path)
        if _log.isEnabledFor(logging.INFO):
            _log.info("wrote %d bytes to %s", self._folder.size(), self.path)
        return self.spark.read.schema(rows.schema).parquet(self.path)

    def refresh(self, label: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Return the table's rows, rebuilding the table first unless its label matches ``label``."""
        return self.read() if self.label() == label else self.replace(build_fn(), label)

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        if not self.exists():
            raise FileNotFoundError(f"no finished write in {self.path}")
        return self.spark.read.parquet(self.path)

    def exists(self) -> bool:
        """Return whether the directory contains a completed write."""
        return self._folder.holds(SUCCESS_MARKER)

    def label(self) -> str | None:
        """Return the label of the current version, if any."""
        if not (self.exists() and self._folder.holds(_FINGERPRINT_FILE)):
            return None
        return (
            Folder(self.spark, f"{self.path}/{_FINGERPRINT_FILE}").read_file().decode()
            or None
        )

    def _beside(self, status: str) -> str:
        parent_dir, _, table_name = self._folder.full_path().rpartition("/")
        return f"{parent_dir}/_versions/{table_name}/{status}-{int(time.time())}-{uuid.uuid4().hex}"


class Output:
    """The directory for a job's output tables. Defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = path or new_scratch_path(spark, "output")

    def table(self, name: str) -> Table:
        """Return the named table, which need not exist yet."""
        return Table(self.spark, f"{self.path}/{name}")

    def journal(self, name: str, schema: StructType | None = None) -> Journal:
        """Return the named table as a journal, for incremental writes."""
        return Journal(self.spark, f"{self.path}/{name}", schema)


def compute_write_fingerprint(*inputs: object) -> str:
    """Hash a write's inputs and the library version for use as its label."""
    return hashlib.sha256(repr((__version__, inputs)).encode()).hexdigest()[:20]
