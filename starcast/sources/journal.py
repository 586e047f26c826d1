"""Versioned tables that are updated in batches and stay consistent and readable after a crash.

Each write creates a numbered version in a new Parquet folder, named after the version range it
covers, its attempt number and its label. It is committed once Spark writes the success marker::

    listings/0000/00/00000001-00000001-0/
    listings/0000/00/00000002-00000002-0/          appended
    totals/0000/00/00000001-00000002-0-batch_1/    replaces version 1

The label lets a restarted job recognise a batch it has already committed. Nothing is ever deleted,
but versions are grouped 100 per directory, and readers list only directories with an active version.
A journal has a single writer at a time, so the writer only needs to list versions at startup.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starcast.sources.folders import SUCCESS_MARKER_OPTIONS, SUCCESS_MARKER, Folder

COMPACTION_RATIO = 0.25

_VERSION_NAME_PATTERN = re.compile(r"(\d+)-(\d+)-(\d+)(?:-(\w+))?")


class Version(NamedTuple):
    """A single write, which supersedes all earlier versions numbered ``since`` or higher."""

    number: int
    attempt: int
    since: int
    label: str | None

    @property
    def name(self) -> str:
        """The version's folder path, relative to the journal root."""
        base_path = f"{_version_directory(self.number)}/{self.since:08d}-{self.number:08d}-{self.attempt}"
        return f"{base_path}-{self.label}" if self.label else base_path


class Journal:
    """A versioned table stored under ``path``. Pass ``schema`` to skip schema inference on read."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self._schema = schema
        self._folder = Folder(spark, path)
        self._written: list[Version] | None = None
        self._row_counts: dict[Version, int] = {}

    def replace(
        self, rows: DataFrame, label: str | None = None, since: int = 1
    ) -> None:
        """Commit ``rows`` as a new version, superseding all versions from ``since`` onward."""
        active, uncommitted = (self._written, []) if self._written else self._list()
        number = active[-1].number + 1 if active else 1
        attempt = 1 + max(
            (v.attempt for v in uncommitted if v.number == number), default=-1
        )
        version = Version(number, attempt, min(since, number), label)
        if not re.fullmatch(r"\w*", label or ""):
            raise ValueError(
                f"a label holds only letters, digits and underscores: {label!r}"
            )

        self._written = None
        self._save(rows, f"{self.path}/{version.name}")
        while active and active[-1].number >= version.since:
            active.pop()
        active.append(version)
        self._written, self._schema = active, rows.schema

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append ``rows`` to the table."""
        self.replace(rows, label, since=self.last_number() + 1)

    def refresh(self, label: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, rebuilding it first unless its latest version has this label."""
        if self.label() != label:
            self.replace(build(), label)
        return self.read()

    def read(self, versions: Sequence[Version] | None = None) -> DataFrame:
        """Read the current snapshot, or only the given versions."""
        versions = self.versions() if versions is None else versions
        if not versions:
            raise FileNotFoundError(f"no finished write in {self.path}")
        return self._load([version.name for version in versions])

    def versions(self) -> Sequence[Version]:
        """Return the committed versions in the current snapshot, oldest first."""
        return self._written or self._list()[0]

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self.versions())

    def label(self) -> str | None:
        """Return the label of the latest committed version."""
        return next((version.label for version in reversed(self.versions())), None)

    def last_number(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return next((version.number for version in reversed(self.versions())), 0)

    def outgrown(self) -> list[Version]:
        """Return the versions due for compaction.

        These start at the first version whose successors together have at least
        ``COMPACTION_RATIO`` times its row count.
        """
        versions = list(self.versions())
        cached_counts = self._row_counts
        if len(versions) < 2:
            return []
        row_counts = [cached_counts.get(v) or self.read([v]).count() for v in versions]
        self._row_counts = dict(zip(versions, row_counts))
        for index, row_count in enumerate(row_counts[:-1]):
            if sum(row_counts[index + 1 :]) >= COMPACTION_RATIO * row_count:
                return versions[index:]
        return []

    def _save(self, rows: DataFrame, path: str) -> None:
        rows.write.options(**SUCCESS_MARKER_OPTIONS).parquet(path)

    def _load(self, version_names: Sequence[str]) -> DataFrame:
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(*(f"{self.path}/{name}" for name in version_names))

    def _list(self) -> tuple[list[Version], list[Version]]:
        """List the active versions and any uncommitted attempts that follow them.

        A version number is retried until it commits, so only the latest can be uncommitted.
        """
        list_attempts = cache(self._on_shelf)
        active = []
        uncommitted = []
        for version in (
            v for directory in self._shelves() for v in list_attempts(directory)
        ):
            if self._folder.holds(f"{version.name}/{SUCCESS_MARKER}"):
                active.append(version)
                break
            uncommitted.append(version)
        while active and (number := active[-1].since - 1):
            active.append(
                next(
                    v
                    for v in list_attempts(_version_directory(number))
                    if v.number == number
                )
            )
        return active[::-1], uncommitted

    def _shelves(self) -> Iterator[str]:
        """Yield the directories that group versions, newest first."""
        for parent_dir in filter(str.isdigit, reversed(self._folder.names())):
            names = Folder(self.spark, f"{self.path}/{parent_dir}").names()
            yield from (f"{parent_dir}/{name}" for name in reversed(names))

    def _on_shelf(self, directory: str) -> list[Version]:
        """List the write attempts in one directory, newest first."""
        matches = map(
            _VERSION_NAME_PATTERN.fullmatch,
            Folder(self.spark, f"{self.path}/{directory}").names(),
        )
        attempts = (
            Version(int(m[2]), int(m[3]), int(m[1]), m[4]) for m in matches if m
        )
        return sorted(attempts, reverse=True)


def _version_directory(number: int) -> str:
    return f"{number // 10_000:04d}/{number // 100 % 100:02d}"
