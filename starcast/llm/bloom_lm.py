"""An n-gram language model that stores its counts in a log-frequency Bloom filter.

Tokens are words (split on ASCII whitespace, with A-Z lowercased) plus one end token per text,
which also serves as the context of its first word. Every n-gram of every training text is counted.
With counts ``c`` read from the filter, ``N`` training tokens and vocabulary size ``V``::

    P(w)     = (c(w) + 1) / (N + V + 1)
    P(w | h) = (c(h w) + prior * P(w | h without its first word)) / (c(h) + prior)

The filter is built in shards, each from a bounded subset of the n-grams. It is broadcast if its
measured size allows. Otherwise the n-grams are shuffled to the shards, which gives the same scores.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from starcast.llm.blocks import BlockedRows, assign_blocks, estimate_text_bytes
from starcast.llm.kernels import parcels
from starcast.llm.kernels.log_bloom import (
    build_filter,
    quantise,
    read_levels,
    dequantise,
)
from starcast.llm.kernels.ragged import Ragged
from starcast.llm.kernels.words import extend, mix_hashes, tokenize_and_hash
from starcast.llm.routing import (
    RESPONSE_SCHEMA,
    MESSAGE_SCHEMA,
    Route,
    lookup_response_values,
    merge_key_counts,
    build_responses,
)
from starcast.llm.steps import store
from starcast.llm.workers import (
    BATCH_BYTES,
    Columns,
    map_batches,
    repartition_if_small,
    sanitize_text,
)
from starcast.sources.table import Table

MAX_BROADCAST_BYTES = 256 << 20
PRIOR = 1000.0

# Unigrams use the lowest quarter of the key space, about their share of a block's distinct n-grams.
# Their counts are exact, so their keys stay full-length and are packed apart from truncated keys.
_WORD_KEY_RANGE = np.uint64(1 << 62)
# Words never contain spaces, so the leading space distinguishes the end token from any word.
_END_TOKEN_KEY = np.uint64(xxh3_64_intdigest(b" end")) % _WORD_KEY_RANGE
_MIN_KEY_BITS = 32
# A response packs a key's quantised level in its low byte and, for words, the exact count above it.
_LEVELS = 256

_SHARDS_SCHEMA = (
    "shard int, bloom binary, words binary, word_counts binary, "
    "n_bytes bigint, n_tokens bigint, n_words bigint, n_texts bigint"
)
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


class ModelStats(NamedTuple):
    """A model's filter size in bytes and its counts of training tokens, distinct tokens and texts."""

    n_bytes: int
    n_tokens: int
    n_words: int
    n_texts: int


class NgramHasher(NamedTuple):
    """Hashes n-grams of up to ``order`` tokens, truncating multi-token keys to about ``bits`` bits."""

    order: int
    bits: int

    def of(self, tokens: Ragged) -> np.ndarray:
        """Return an array whose row ``n - 1`` holds the key of the n-gram ending at each token."""
        keys, hashes = [tokens.values], tokens.values
        while len(keys) < self.order:
            context_hashes = np.roll(hashes, 1)
            context_hashes[tokens.offsets[:-1]] = _END_TOKEN_KEY + np.uint64(
                len(keys) - 1
            )
            hashes = extend(context_hashes, tokens.values)
            ngram_keys = _WORD_KEY_RANGE + mix_hashes(hashes) // 4 * 3
            keys.append(parcels.truncate_keys(ngram_keys, self.bits))
        return np.stack(keys)


@dataclass(frozen=True)
class BloomLanguageModel:
    """A model stored with one row per shard, holding its part of the filter and exact vocabulary."""

    table: DataFrame
    route: Route
    keys: NgramHasher
    totals: ModelStats

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 2,
        bits_per_event: int = 12,
        shard_bytes: int = BATCH_BYTES,
    ) -> "BloomLanguageModel":
        """Count all n-grams of up to ``order`` tokens, including those in duplicate rows.

        Creates one shard per ``shard_bytes`` of text. At 12 ``bits_per_event``, about 1% of counts
        are overestimated by one level. N-grams are shuffled as hashes just long enough to keep the
        collision probability within that error rate.
        """
        if order < 1:
            raise ValueError(f"an n-gram has at least one token, not {order}")
        total_bytes = estimate_text_bytes(docs)
        route = Route.to(total_bytes // shard_bytes + 1)
        hasher = NgramHasher(
            order, max(total_bytes.bit_length() + bits_per_event // 3, _MIN_KEY_BITS)
        )

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            partition_id = TaskContext.get().partitionId()
            return (
                route.send(partition_id, hasher.of(_tokens(batch["text"])))
                for batch in batches
            )

        def build_shard_row(shard: int, received: pa.Table) -> Columns:
            row = {"shard": shard} | _build_shard(
                *merge_key_counts(received), bits_per_event
            )
            return {name: [value] for name, value in row.items()}

        messages = map_batches(
            repartition_if_small(docs).select(sanitize_text()),
            count_ngrams,
            MESSAGE_SCHEMA,
        )
        return cls._of(
            store(
                route.deliver(messages, route.shards).apply(
                    build_shard_row, _SHARDS_SCHEMA
                )
            ),
            route,
            hasher,
        )

    def save(self, table: Table) -> None:
        """Write the shards, each with the settings needed to use it."""
        settings = {
            "hops": F.lit(list(self.route.hops)),
            "ngram_order": F.lit(self.keys.order),
            "key_bits": F.lit(self.keys.bits),
        }
        table.replace(self.table.withColumns(settings))

    @classmethod
    def load(cls, table: Table) -> "BloomLanguageModel":
        """Load a saved model and compute its stats without collecting the shards to the driver."""
        shards_df = table.read()
        hops, *hasher_args = shards_df.select(
            "hops", "ngram_order", "key_bits"
        ).first() or ([1], 1, 64)
        return cls._of(shards_df, Route(tuple(hops)), NgramHasher(*hasher_args))

    @classmethod
    def _of(
        cls, shards_df: DataFrame, route: Route, hasher: NgramHasher
    ) -> "BloomLanguageModel":
        stats_df = shards_df.agg(
            *(F.zeroifnull(F.sum(name)) for name in ModelStats._fields)
        )
        return cls(shards_df, route, hasher, ModelStats(*stats_df.first()))

    def score(
        self,
        docs: DataFrame,
        prior: float = PRIOR,
        broadcast_bytes: int = MAX_BROADCAST_BYTES,
        block_bytes: int = BATCH_BYTES,
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` and two log10 probabilities per input row.

        ``score`` comes from this model and ``base_score`` from an add-one smoothed unigram model on
        exact counts. ``n_known`` is the number of tokens seen in training. Null or empty text is
        scored as the end token alone. A model trained on no texts gives every token probability 1.
        """
        bloom = self._broadcast() if self.totals.n_bytes <= broadcast_bytes else None
        scorer = _Scorer(self.route, self.keys, self.totals, prior, bloom)

        def query_shards(requests: BlockedRows) -> DataFrame:
            station_ids = F.sequence(
                "shard", F.lit(requests.count - 1), F.lit(self.route.shards)
            )
            columns = "words", "word_counts", *([] if bloom else ["bloom"])
            replicas_df = self.table.select(
                F.explode(station_ids).alias("station"), *columns
            )
            return requests.apply_with(replicas_df, _query_shard, RESPONSE_SCHEMA)

        blocks = assign_blocks(docs, estimate_text_bytes(docs), block_bytes)
        responses = self.route.ask(
            blocks.apply(scorer.ask, MESSAGE_SCHEMA), blocks.count, query_shards
        )
        return blocks.apply_with(responses, scorer.score, _SCORES_SCHEMA)

    def _broadcast(self) -> Broadcast:
        """Collect the full filter one partition at a time and broadcast it.

        A shard with no n-grams is represented by a single zeroed 64-bit word.
        """
        shard_lengths = np.ones(self.route.shards, np.int64)
        for shard, n_bytes in self.table.select("shard", "n_bytes").collect():
            shard_lengths[shard] = n_bytes // 8
        bloom = Ragged.of_lengths(np.zeros(shard_lengths.sum(), "<u8"), shard_lengths)
        shard_views = list(bloom.rows())
        for shard, filter_bytes in self.table.select("shard", "bloom").toLocalIterator(
            True
        ):
            shard_views[shard][:] = np.frombuffer(filter_bytes, "<u8")
        return self.table.sparkSession.sparkContext.broadcast(bloom)


@dataclass(frozen=True)
class _Scorer:
    """Scores a block in two passes: request counts from the shards, then compute the scores."""

    route: Route
    keys: NgramHasher
    totals: ModelStats
    prior: float
    bloom: Broadcast | None

    def ask(self, block_id: int, docs: pa.Table) -> Columns:
        tokens = _tokens(docs["text"])
        return self.route.inquire(
            block_id, tokens.values if self.bloom else self.keys.of(tokens)
        )

    def score(self, docs: pa.Table, responses: pa.Table) -> Columns:
        tokens = _tokens(docs["text"])
        ngram_keys = self.keys.of(tokens)
        if self.bloom:
            word_counts = lookup_response_values(tokens.values, responses) // _LEVELS
            levels = np.stack([self._probe(keys) for keys in ngram_keys])
        else:
            (word_counts, *_), levels = divmod(
                lookup_response_values(ngram_keys, responses), _LEVELS
            )
        probabilities = self._smooth(dequantise(levels), tokens.offsets[:-1])
        return {
            "doc_id": docs["doc_id"],
            "n_tokens": tokens.lengths(),
            "n_known": tokens.sums(word_counts > 0),
            "base_score": tokens.sums(np.log10(self._add_one(word_counts))),
            "score": tokens.sums(np.log10(probabilities)),
        }

    def _probe(self, keys: np.ndarray) -> np.ndarray:
        unique_keys, inverse_indices = np.unique(keys, return_inverse=True)
        return read_levels(self.bloom.value, unique_keys)[inverse_indices]

    def _add_one(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 1) / (self.totals.n_tokens + self.totals.n_words + 1)

    def _smooth(self, counts: np.ndarray, doc_starts: np.ndarray) -> np.ndarray:
        """Compute each token's smoothed probability from the counts of the n-grams ending at it."""
        capped_counts = np.minimum(counts[0], self.totals.n_tokens)
        probabilities = self._add_one(capped_counts)
        start_context_count = dequantise(quantise(self.totals.n_texts))
        for ngram_counts in counts[1:]:
            context_counts = np.roll(capped_counts, 1)
            context_counts[doc_starts], start_context_count = start_context_count, 0
            # Correct false positives: an n-gram cannot be more frequent than its prefix or suffix.
            capped_counts = np.minimum(
                ngram_counts, np.minimum(capped_counts, context_counts)
            )
            probabilities = (capped_counts + self.prior * probabilities) / (
                context_counts + self.prior
            )
        return probabilities


def _tokens(texts: pa.Array | pa.ChunkedArray) -> Ragged:
    hashes, offsets = tokenize_and_hash(texts)
    return Ragged(hashes % _WORD_KEY_RANGE, offsets).with_last(_END_TOKEN_KEY)


def _build_shard(
    keys: np.ndarray, counts: np.ndarray, bits_per_event: int
) -> dict[str, object]:
    bloom = build_filter(keys, counts, bits_per_event)
    is_word = keys < _WORD_KEY_RANGE
    return {
        "bloom": bloom.tobytes(),
        "words": parcels.pack_keys(keys[is_word]),
        "word_counts": parcels.pack_numbers(counts[is_word]),
        "n_bytes": bloom.nbytes,
        "n_tokens": counts[is_word].sum(),
        "n_words": is_word.sum(),
        "n_texts": counts[keys == _END_TOKEN_KEY].sum(),
    }


def _query_shard(received: pa.Table, shard: pa.Table) -> Columns:
    """Look up the requested keys in ``shard``, which has no row if training left it empty."""

    def lookup_values(keys: np.ndarray, _: np.ndarray) -> np.ndarray:
        values = np.zeros(len(keys), np.int64)
        word_keys = parcels.keys_in(shard["words"]).values
        _, key_idx, word_idx = np.intersect1d(
            keys, word_keys, assume_unique=True, return_indices=True
        )
        values[key_idx] = parcels.numbers_in(shard["word_counts"])[word_idx] * _LEVELS
        if len(shard) and "bloom" in shard.column_names:
            values += read_levels(Ragged.of_bytes(shard["bloom"]).view("<u8"), keys)
        return values

    return build_responses(received, lookup_values)
