"""A sparse document-term matrix with a corpus-wide dictionary, in CSR shards.

Words are split on ASCII whitespace, are case-sensitive, and are identified by 64-bit hashes.
The dictionary grows with the corpus, so no single task holds it. Each block of documents sends its
distinct words to the dictionary shards that own them, and gets their term IDs (column indices) back.

Every input row becomes a matrix row, including duplicates and rows with a null ID. Null, empty or
blank text produces an all-zero row. Texts are not truncated, and empty input produces no shards.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.blocks import BlockedRows, assign_blocks, estimate_text_bytes
from starcast.llm.kernels.ragged import Ragged
from starcast.llm.kernels.words import hash_words, split_words
from starcast.llm.routing import (
    RESPONSE_SCHEMA,
    MESSAGE_SCHEMA,
    Route,
    lookup_response_values,
    build_responses,
)
from starcast.llm.workers import BATCH_BYTES, Columns


@dataclass(frozen=True)
class TermMatrix:
    """Document blocks and the term IDs of each block's words. Nothing is materialized yet."""

    blocks: BlockedRows
    term_ids: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        passthrough_cols: Sequence[Column | str] = (),
        block_bytes: int = BATCH_BYTES,
    ) -> "TermMatrix":
        """Encode all documents, labelling each row with ``doc_id`` and ``passthrough_cols``.

        Term IDs are nearly contiguous and do not depend on how the input is partitioned.
        """
        blocks = assign_blocks(
            docs, estimate_text_bytes(docs), block_bytes, passthrough_cols
        )
        route = Route.to(blocks.count)

        def send_vocabulary(block: int, block_docs: pa.Table) -> Columns:
            return route.send(
                block, hash_words(split_words(block_docs["text"]).vocabulary)
            )

        def assign_term_ids(shard_id: int, messages: pa.Table) -> Columns:
            return build_responses(
                messages,
                lambda words, _: np.arange(len(words)) * route.shards + shard_id,
            )

        messages_df = blocks.apply(send_vocabulary, MESSAGE_SCHEMA)
        return cls(
            blocks,
            route.ask(
                messages_df,
                blocks.count,
                lambda shards: shards.apply(assign_term_ids, RESPONSE_SCHEMA),
            ),
        )

    def shards(self) -> DataFrame:
        """Return one row per block, in compressed sparse row (CSR) format.

        Document ``rows[i]`` has the sorted term IDs ``indices[indptr[i]:indptr[i + 1]]``, and the
        same slice of ``counts`` holds their term frequencies.
        """
        label_type = self.blocks.rows.drop("block", "text").schema.simpleString()
        schema = f"rows array<{label_type}>, indptr array<int>, indices array<bigint>, counts array<int>"
        return self.blocks.apply_with(self.term_ids, _build_sparse_block, schema)

    def row_totals(self) -> DataFrame:
        """Return each document's label, row sum (``n_words``) and nonzero count (``n_distinct``)."""
        nnz_expr = "indptr[at + 1] - indptr[at]"
        row_sum_expr = f"aggregate(slice(counts, indptr[at] + 1, {nnz_expr}), 0L, (sum, n) -> sum + n)"
        totals_expr = f"struct(row AS row, {row_sum_expr} AS n_words, bigint({nnz_expr}) AS n_distinct)"
        exploded_df = self.shards().selectExpr(
            f"inline(transform(rows, (row, at) -> {totals_expr}))"
        )
        return exploded_df.select("row.*", "n_words", "n_distinct")

    def dictionary(self) -> DataFrame:
        """Return the mapping from ``term_id`` to ``word``."""
        terms_df = self.blocks.apply_with(
            self.term_ids, _spell, "term_id bigint, word binary"
        )
        return terms_df.distinct().withColumn("word", F.col("word").cast("string"))


def _build_sparse_block(docs: pa.Table, answers: pa.Table) -> Columns:
    vocabulary, words = split_words(docs["text"])
    term_ids, ranks = np.unique(
        lookup_response_values(hash_words(vocabulary), answers), return_inverse=True
    )
    row_starts = np.arange(len(docs) + 1) << 32
    cell_keys = np.repeat(row_starts[:-1], words.lengths()) | ranks[words.values]
    nonzero_keys, counts = np.unique(cell_keys, return_counts=True)
    csr_arrays = {
        "indptr": np.searchsorted(nonzero_keys, row_starts).astype(np.int32),
        "indices": term_ids[nonzero_keys & 0xFFFFFFFF],
        "counts": counts.astype(np.int32),
    }
    labels = docs.drop_columns(["block", "text"]).to_struct_array().combine_chunks()
    list_columns = {
        name: Ragged.of_lengths(values, [len(values)]).to_lists()
        for name, values in csr_arrays.items()
    }
    return {"rows": pa.ListArray.from_arrays([0, len(labels)], labels), **list_columns}


def _spell(docs: pa.Table, answers: pa.Table) -> Columns:
    vocabulary = split_words(docs["text"]).vocabulary
    return {
        "term_id": lookup_response_values(hash_words(vocabulary), answers),
        "word": vocabulary,
    }
