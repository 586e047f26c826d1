"""Pack tokenized documents into fixed-length training sequences.

Documents are partitioned into streams of bounded size. Each stream uses online sum-of-squares bin
packing, which keeps bins open at many fill levels so that many documents fit exactly. The text is
shuffled once, and the result is independent of the input partitioning.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.blocks import assign_blocks, estimate_text_bytes
from starcast.llm.kernels.ragged import Ragged
from starcast.llm.kernels.sum_of_squares import pack
from starcast.llm.kernels.tokenizer import CachedTokenizer
from starcast.llm.workers import Columns, ModelFile, split_batch

SEQUENCE_TOKENS = 2048
STREAM_BYTES = 8 << 20

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, token_ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
    tolerated_gap: int = 16,
    stream_bytes: int = STREAM_BYTES,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and assign every token to exactly one sequence.

    Returns one row per document chunk: ``doc_id``, the chunk's ``start`` and ``length`` within the
    document's ``doc_tokens``, its ``sequence_id`` and ``offset`` in that sequence, and its
    ``token_ids`` as little-endian unsigned 32-bit integers. Sequence ids are unique but not
    consecutive.

    Documents longer than a sequence are split. At the end of a stream, documents in the emptiest
    bins are also split to fill gaps larger than ``tolerated_gap`` tokens; set it to the sequence
    length to disable this. A null or empty text produces only ``end_id``. Duplicate rows and rows
    with a null id are packed like any other.
    """
    if sequence_tokens < 1 or tolerated_gap < 0:
        raise ValueError(
            "a sequence holds at least one token, and a gap is not negative"
        )
    tokenizer = ModelFile.broadcast(docs.sparkSession, tokenizer_path, CachedTokenizer)
    packer = _StreamPacker(tokenizer, end_id, sequence_tokens, tolerated_gap)
    return assign_blocks(docs, estimate_text_bytes(docs), stream_bytes).apply(
        packer, _PIECES_SCHEMA
    )


def assemble_sequences(
    chunks: DataFrame, pad_id: int, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Merge chunks into one row per sequence: ``n_tokens``, ``doc_ids``, ``offsets``, ``token_ids``.

    Token ids are padded to ``sequence_tokens`` unless the token count is a power of two.
    """
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    ).alias("parts")
    n_tokens = F.col("n_tokens")
    concatenated = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_length = (
        F.when(F.bit_count(n_tokens) == 1, n_tokens)
        .otherwise(sequence_tokens)
        .cast("int")
    )
    padded = F.rpad(
        concatenated, 4 * padded_length, F.lit(pad_id.to_bytes(4, "little"))
    )
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks
    )
    return sequences.select(
        "sequence_id",
        n_tokens,
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
        padded.alias("token_ids"),
    )


@dataclass(frozen=True)
class _StreamPacker:
    """Tokenizes and packs the documents of one stream in ``doc_id`` order."""

    tokenizer: ModelFile[CachedTokenizer]
    end_id: int
    sequence_tokens: int
    tolerated_gap: int

    def __call__(self, stream_id: int, docs: pa.Table) -> Columns:
        docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        encode = self.tokenizer.load().encode
        token_ids = [
            row
            for batch in split_batch(docs)
            for row in encode(batch["text"], self.end_id).rows()
        ]
        doc_tokens = [len(row) for row in token_ids]
        bins = pack(doc_tokens, self.sequence_tokens, self.tolerated_gap)

        chunks = [chunk for bin_chunks in bins for chunk in bin_chunks]
        doc_indices, starts, lengths = np.array(chunks).T
        token_slices = [
            token_ids[doc_idx][start : start + length]
            for doc_idx, start, length in chunks
        ]
        chunk_tokens = Ragged.of_lengths(np.concatenate(token_slices), lengths)
        bin_ids = np.repeat(
            np.arange(len(bins)), [len(bin_chunks) for bin_chunks in bins]
        )
        return {
            "doc_id": docs["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": np.array(doc_tokens)[doc_indices],
            "sequence_id": (stream_id << 32) + bin_ids,
            "offset": chunk_tokens.offsets[:-1]
            - chunk_tokens.offsets[np.searchsorted(bin_ids, bin_ids)],
            "token_ids": chunk_tokens.to_binary(),
        }
