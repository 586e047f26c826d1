"""Per-document sets of word shingles, sorted by ascending document frequency."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from starcast.llm.blocks import BlockedRows, assign_blocks, estimate_text_bytes
from starcast.llm.kernels.parcels import truncate_keys
from starcast.llm.kernels.ragged import Ragged
from starcast.llm.kernels.words import build_shingle_sets, tokenize_and_hash
from starcast.llm.routing import (
    RESPONSE_SCHEMA,
    MESSAGE_SCHEMA,
    Route,
    lookup_response_values,
    build_responses,
)
from starcast.llm.workers import Columns

_PARITIES_PER_SHINGLE = 2
# The cost of comparing one shingle during verification, relative to joining one posting.
_COMPARISON_COST = 0.1

_SHINGLE_SETS_SCHEMA = (
    "doc_id bigint, n_shingles bigint, "
    "digest binary, shared array<bigint>, parities array<bigint>, matches int, commonness double"
)


def build_ranked_shingle_sets(
    docs: DataFrame, width: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Return one row per document, with ``doc_id``, ``n_shingles`` and its ranked shingle set.

    Shingles unique to one document sort first and cannot match, so they are only counted. If too
    few shared shingles remain to reach the threshold, the following columns are null:

    ``digest``      a hash of the set, equal for identical sets
    ``shared``      the 64-bit hashes of the shared shingles, rarest first
    ``parities``    one bit per hash bucket, set if it holds an odd number of shared shingles; the
                    bucket count is a power of two that grows with the set
    ``matches``     how many prefix shingles a candidate must share; see :func:`choose_required_matches`
    ``commonness``  the mean log frequency, which is highest near the centre of a duplicate cluster
    """
    text_bytes = estimate_text_bytes(docs)
    blocks = assign_blocks(docs, text_bytes, block_bytes)
    ranker = _ShingleRanker(
        width, threshold, Route.to(blocks.count), text_bytes.bit_length() + 1
    )
    responses_df = ranker.route.ask(
        blocks.apply(ranker.count, MESSAGE_SCHEMA),
        blocks.count,
        _aggregate_shingle_counts,
    )
    return blocks.apply_with(responses_df, ranker.rank, _SHINGLE_SETS_SCHEMA)


def choose_required_matches(frequencies: np.ndarray, size: int, overlap: int) -> int:
    """Return the number of required prefix matches that minimises a document's search cost.

    ``frequencies`` holds the document frequencies of its shared shingles, in ascending order. A
    near duplicate shares at least ``overlap`` of them. Each extra required match extends the prefix
    by one shingle, whose postings must be joined. In return it prunes false positives: candidates
    that share only part of the prefix, each of which would be verified against the whole set.
    """
    match_counts = np.arange(1, overlap + 1)
    prefix_lengths = len(frequencies) - overlap + match_counts
    posting_counts = np.cumsum(frequencies - 1)[prefix_lengths - 1]
    false_positives = (
        posting_counts - prefix_lengths * (frequencies[0] - 1)
    ) / match_counts**2
    return int(
        match_counts[
            np.argmin(posting_counts + false_positives * size * _COMPARISON_COST)
        ]
    )


@dataclass(frozen=True)
class _ShingleRanker:
    """Runs two passes over a block: one emits shingle counts, and one sorts by the corpus totals.

    Shingles are counted by the leading ``key_bits`` of their hashes, which rarely collide.
    Collisions inflate a shingle's frequency equally for every document, so they can add candidates
    but never cause a missed match.
    """

    width: int
    threshold: Fraction
    route: Route
    key_bits: int

    def count(self, block: int, docs: pa.Table) -> Columns:
        return self.route.send(
            block, truncate_keys(self._sets(docs).values, self.key_bits)
        )

    def rank(self, docs: pa.Table, responses: pa.Table) -> Columns:
        shingle_sets = self._sets(docs)
        frequencies = Ragged(
            lookup_response_values(
                truncate_keys(shingle_sets.values, self.key_bits), responses
            ),
            shingle_sets.offsets,
        )
        column_values = zip(*self._describe(shingle_sets, frequencies))
        named_columns = zip(
            ("digest", "shared", "parities", "matches", "commonness"),
            map(list, column_values),
        )
        return {
            "doc_id": docs["doc_id"],
            "n_shingles": shingle_sets.lengths(),
            **dict(named_columns),
        }

    def _sets(self, docs: pa.Table) -> Ragged:
        return build_shingle_sets(tokenize_and_hash(docs["text"]), self.width)

    def _describe(self, shingle_sets: Ragged, frequencies: Ragged) -> Iterator[tuple]:
        shared_sizes = shingle_sets.sums(frequencies.values > 1).tolist()
        for shingles, counts, n_shared in zip(
            shingle_sets.rows(), frequencies.rows(), shared_sizes
        ):
            min_overlap = ceil(self.threshold * len(shingles))
            if n_shared < max(min_overlap, 1):
                yield None, None, None, None, None
                continue
            order = np.argsort(counts, kind="stable")[-n_shared:]
            shared_shingles = shingles[order].view(np.int64)
            required_matches = choose_required_matches(
                counts[order], len(shingles), min_overlap
            )
            digest = xxh3_128_digest(shingles)
            mean_log_frequency = np.log(counts).mean()
            yield digest, shared_shingles, _compute_parity_bitmap(
                shared_shingles
            ), required_matches, mean_log_frequency


def _compute_parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    num_buckets = max(1 << (_PARITIES_PER_SHINGLE * len(shingles) - 1).bit_length(), 64)
    return np.packbits(
        np.bincount(shingles % num_buckets, minlength=num_buckets) & 1
    ).view(np.int64)


def _aggregate_shingle_counts(shards: BlockedRows) -> DataFrame:
    return shards.apply(
        lambda _, messages: build_responses(messages, lambda keys, totals: totals),
        RESPONSE_SCHEMA,
    )
