"""A tokenised corpus stored as seekable Zstandard files, with random access to documents.

    DIR/tokens/*.zst    documents in ascending ID order; see starcast.llm.kernels.seekable
    DIR/manifest/       Parquet, one row per file with its ID range and starting token offset

Each task attempt writes uniquely named files. The manifest is written last and lists only files
from the attempts that Spark accepted, so executor loss at worst leaves orphaned files that readers
never see. The directory must be accessible to PyArrow on every executor.
"""

import re
import uuid
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm.blocks import doc_id
from starcast.llm.kernels.ragged import Ragged
from starcast.llm.kernels.seekable import (
    CorruptTokenFile,
    SeekableReader,
    SeekableWriter,
)
from starcast.llm.kernels.tokenizer import CachedTokenizer
from starcast.llm.steps import store
from starcast.llm.workers import Columns, ModelFile, map_batches, sanitize_text
from starcast.operators.ordering import running_total
from starcast.session import get_shuffle_partitions
from starcast.sources.folders import Folder

TOKENS_PER_FILE = 128 << 20
MAX_DOCUMENTS_PER_FILE = 1 << 20
MAX_REQUESTED_IDS = 1 << 23
_TOKENS_PER_READ = 1 << 20

_FILES_SCHEMA = (
    "task int, number int, file_name string, "
    "first_doc_id bigint, last_doc_id bigint, n_docs bigint, n_tokens bigint"
)
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    file_tokens: int = TOKENS_PER_FILE,
    compression_level: int = 1,
) -> DataFrame:
    """Tokenise each text in full, append ``end_id``, write the files, and return the manifest.

    A file is closed after the document that brings it to ``file_tokens``. Null or empty text is
    encoded as just ``end_id``. Duplicate rows are all written. Rows with a null ``doc_id`` are
    dropped because they cannot be ordered or looked up. Raises ``FileExistsError`` if
    ``output_dir`` already has a manifest.
    """
    spark = docs.sparkSession
    target = Folder(docs.sparkSession, output_dir)
    if target.holds("manifest"):
        raise FileExistsError(f"{output_dir} already holds token files")
    tokenizer = ModelFile.broadcast(spark, tokenizer_path, CachedTokenizer)
    writer = _TaskWriter(
        target.full_path(), tokenizer, end_id, file_tokens, compression_level
    )
    valid_df = docs.select(doc_id(), sanitize_text()).where("doc_id IS NOT NULL")
    files_df = store(
        map_batches(
            valid_df.orderBy("doc_id", F.xxhash64("text")), writer, _FILES_SCHEMA
        )
    )

    cumulative_df = running_total(files_df, ["task", "number"], "n_tokens", "end")
    manifest_df = cumulative_df.withColumn("start", F.col("end") - F.col("n_tokens"))
    manifest_df.drop("task", "number", "end").write.parquet(f"{output_dir}/manifest")
    return spark.read.parquet(f"{output_dir}/manifest")


def read_token_files(
    spark: SparkSession, input_dir: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read all documents, or only ``doc_ids`` without reading or decompressing any other frames.

    Each row has ``doc_id``, ``start`` (its token offset in the corpus), ``n_tokens`` and
    ``token_ids``, as little-endian unsigned 32-bit integers. A corrupt file fails the job.
    """
    manifest_df, broadcast_ids = spark.read.parquet(f"{input_dir}/manifest"), None
    if doc_ids is not None:
        if len(doc_ids) > MAX_REQUESTED_IDS:
            raise ValueError(
                "for so many documents, read all and join them with the ids"
            )
        broadcast_ids = spark.sparkContext.broadcast(
            np.unique(np.fromiter(doc_ids, np.int64))
        )
    base_path = Folder(spark, input_dir).full_path()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for manifest_entry in chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            try:
                yield from _read_file(
                    base_path,
                    manifest_entry,
                    broadcast_ids.value if broadcast_ids else None,
                )
            except CorruptTokenFile as error:
                raise CorruptTokenFile(
                    f"{manifest_entry['file_name']}: {error}"
                ) from error

    return map_batches(
        manifest_df.repartitionByRange(get_shuffle_partitions(spark), "start"),
        read_partition,
        _DOCUMENTS_SCHEMA,
    )


@dataclass(frozen=True)
class _TaskWriter:
    """Streams one task's sorted documents into files."""

    folder: str
    tokenizer: ModelFile[CachedTokenizer]
    end_id: int
    file_tokens: int
    level: int

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        documents = self._encode(batches)
        partition_id = TaskContext.get().partitionId()
        for file_index, first_doc in enumerate(documents):
            file_name = f"{partition_id:06d}-{file_index:04d}-{uuid.uuid4().hex}.zst"
            manifest_entry = {
                "task": partition_id,
                "number": file_index,
                "file_name": file_name,
                "first_doc_id": first_doc[0],
            }
            manifest_entry |= self._write_file(file_name, chain([first_doc], documents))
            yield {column: [value] for column, value in manifest_entry.items()}

    def _encode(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            token_ids = self.tokenizer.load().encode(batch["text"], self.end_id)
            yield from zip(batch["doc_id"].to_pylist(), token_ids.rows())

    def _write_file(
        self, file_name: str, documents: Iterator[tuple[int, np.ndarray]]
    ) -> dict:
        fs, path = _resolve_filesystem(self.folder)
        fs.create_dir(path)
        n_docs = n_tokens = 0
        with fs.open_output_stream(
            f"{path}/{file_name}", None, buffer_size=1 << 20
        ) as stream:
            writer = SeekableWriter(stream, self.level)
            for last_doc_id, token_ids in documents:
                writer.add(last_doc_id, token_ids)
                n_docs, n_tokens = n_docs + 1, n_tokens + len(token_ids)
                if n_tokens >= self.file_tokens or n_docs >= MAX_DOCUMENTS_PER_FILE:
                    break
            writer.finish()
        return {"last_doc_id": last_doc_id, "n_docs": n_docs, "n_tokens": n_tokens}


def _read_file(
    base_path: str, manifest_entry: dict, requested_ids: np.ndarray | None
) -> Iterator[Columns]:
    if requested_ids is not None:
        first_index = np.searchsorted(requested_ids, manifest_entry["first_doc_id"])
        requested_ids = requested_ids[
            first_index : np.searchsorted(
                requested_ids, manifest_entry["last_doc_id"], side="right"
            )
        ]
        if not len(requested_ids):
            return
    fs, path = _resolve_filesystem(base_path)
    with fs.open_input_file(f"{path}/{manifest_entry['file_name']}") as stream:
        reader = SeekableReader(stream)
        token_offsets = (
            manifest_entry["start"] + np.cumsum(reader.n_tokens) - reader.n_tokens
        )
        doc_indices = np.arange(len(token_offsets))
        if requested_ids is not None:
            doc_indices = doc_indices[np.isin(reader.doc_ids, requested_ids)]
        batch_ids = np.cumsum(reader.n_tokens[doc_indices]) // _TOKENS_PER_READ
        for batch_indices in filter(
            len, np.split(doc_indices, np.flatnonzero(np.diff(batch_ids)) + 1)
        ):
            token_ids = np.concatenate(
                list(reader.documents(batch_indices)), dtype="<u4"
            )
            yield {
                "doc_id": reader.doc_ids[batch_indices],
                "start": token_offsets[batch_indices],
                "n_tokens": reader.n_tokens[batch_indices],
                "token_ids": Ragged.of_lengths(
                    token_ids, reader.n_tokens[batch_indices]
                ).to_binary(),
            }


def _resolve_filesystem(base_path: str) -> tuple[FileSystem, str]:
    """Return the PyArrow filesystem and path for the token files under a Hadoop path."""
    return FileSystem.from_uri(
        re.sub("^s3[an]:", "s3:", quote(f"{base_path}/tokens", safe="/:@"))
    )
