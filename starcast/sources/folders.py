"""Folder and small-file utilities for any file system Spark reads: local, HDFS or object store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The marker file Spark creates after a successful write, and the option that enables it.
SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class Folder:
    """A path accessed through the Hadoop FileSystem API, which PySpark does not expose."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        return sorted(
            child.getPath().getName() for child in self._files.listStatus(self._path)
        )

    def holds(self, relative_path: str) -> bool:
        """Return whether ``relative_path`` exists under this folder."""
        return self._files.exists(self._path.suffix(f"/{relative_path}"))

    def file_count(self) -> int:
        """Count the files under this folder recursively."""
        return self._files.getContentSummary(self._path).getFileCount()

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def full_path(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark reports input paths."""
        return self._files.makeQualified(self._path).toString()

    def create_file(self, content: bytes) -> None:
        """Write a small file at this path, which must not already exist."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_file(self) -> bytes:
        """Return the contents of the small file at this path."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def move_to(self, path: str) -> None:
        """Move the folder to ``path``, which must not already exist."""
        target = Folder(self._spark, path)
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self.full_path()} to {path}")

    def remove_at_exit(self) -> None:
        """Delete the folder when the application exits. Use only for folders it created."""
        self._files.deleteOnExit(self._path)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List data files recursively, with their ``path``, ``length`` and ``modificationTime``."""
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a digest of the names, sizes and modification times of the files at ``path``.

    This detects input changes from the file listing alone, without opening any files.
    """
    digest_expr = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    n_files, digest = list_files(spark, path).agg(F.count("*"), digest_expr).first()
    return f"{n_files}:{digest}"
