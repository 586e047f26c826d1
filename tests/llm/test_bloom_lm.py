"""Test the Bloom filter language model against a reference model that uses exact counts."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from starcast.llm.bloom_lm import PRIOR, BloomLanguageModel, NgramHasher
from starcast.llm.kernels.log_bloom import (
    build_filter,
    quantise,
    read_levels,
    dequantise,
)
from starcast.llm.kernels.parcels import get_shard_ids
from starcast.llm.kernels.ragged import Ragged
from starcast.llm.queries import language_model_scores
from tests.llm.support import EDGE_CASE_ROWS, generate_text, split_words
from tests.support import assert_same_rows, get_sample_data_dir

END_TOKEN = None
TRAINING_ROWS = [
    (n, generate_text(random.Random(n), 150, "a b C")) for n in range(10, 60)
] + EDGE_CASE_ROWS


def extract_ngrams(text, order):
    """Yield the n-grams ending at each token, shortest first."""
    tokens = [END_TOKEN, *split_words(text), END_TOKEN]
    for end in range(2, len(tokens) + 1):
        yield [tuple(tokens[end - n : end]) for n in range(1, min(order, end) + 1)]


def expected_scores(training, rows, order):
    counts = Counter(
        ngram
        for _, text in training
        for ngrams in extract_ngrams(text, order)
        for ngram in ngrams
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    total = sum(unigram_counts) + len(unigram_counts) + 1
    approx_counts = Counter(
        {ngram: dequantise(quantise(count)) for ngram, count in counts.items()}
    )
    for doc_id, text in rows:
        in_vocab, base_score, score = [], 0.0, 0.0
        for unigram, *longer_ngrams in extract_ngrams(text, order):
            prob = (approx_counts[unigram] + 1) / total
            for ngram in longer_ngrams:
                prob = (approx_counts[ngram] + PRIOR * prob) / (
                    approx_counts[ngram[:-1]] + PRIOR
                )
            in_vocab.append(unigram in counts)
            base_score = base_score + math.log10((counts[unigram] + 1) / total)
            score = score + math.log10(prob)
        yield doc_id, len(in_vocab), sum(in_vocab), base_score, score


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_reference_with_and_without_broadcast(
    documents, order, through_relays
):
    rows = [*TRAINING_ROWS, (100, "ab ba unseen words ab")]
    # Oversize the filter so that false positives are negligible in this test.
    model = BloomLanguageModel.fit(
        documents(TRAINING_ROWS), order, 2048, shard_bytes=50_000
    )
    expected = list(expected_scores(TRAINING_ROWS, rows, order))
    for limit in model.totals.n_bytes, model.totals.n_bytes - 1:
        scores_df = model.score(
            documents(rows), broadcast_bytes=limit, block_bytes=70_000
        )
        assert_same_rows(scores_df, expected)


@pytest.mark.parametrize(
    "training", [[], [(1, "one")]], ids=["no texts", "empty shards"]
)
def test_save_and_load_with_empty_or_tiny_training_set(
    documents, output, training, odd_rows
):
    BloomLanguageModel.fit(documents(training), shard_bytes=8).save(
        output.table("model")
    )
    model = BloomLanguageModel.load(output.table("model"))
    expected = list(expected_scores(training, odd_rows, 2))
    for limit in -1, 1000:
        assert_same_rows(
            model.score(documents(odd_rows), broadcast_bytes=limit), expected
        )


def test_default_settings_approximate_exact_count_scores(documents):
    rows = [(n, generate_text(random.Random(n), 400)) for n in range(200)]
    model = BloomLanguageModel.fit(documents(rows[:150]), shard_bytes=50_000)
    assert model.keys.bits < 64
    actual = sorted(model.score(documents(rows)).collect())
    for row, (*exact_fields, score) in zip(
        actual, expected_scores(rows[:150], rows, 2), strict=True
    ):
        assert list(row[:-1]) == pytest.approx(exact_fields)
        assert row.score == pytest.approx(score, rel=0.01)


def test_ngrams_with_common_prefix_do_not_skew_shards():
    word_hashes = np.random.default_rng(1).integers(2**62, size=30_000, dtype=np.uint64)
    word_hashes[::2] = word_hashes[0]
    unigrams, bigrams = NgramHasher(order=2, bits=40).of(
        Ragged.of_lengths(word_hashes, [len(word_hashes)])
    )
    assert unigrams.max() < bigrams.min()
    assert np.bincount(get_shard_ids(bigrams[1::2], 16))[4:] == pytest.approx(
        [1250] * 12, rel=0.15
    )


def test_levels_are_never_underestimated_and_rarely_overestimated():
    rng = np.random.default_rng(1)
    keys = rng.integers(2**64, size=100_000, dtype=np.uint64)
    counts = rng.zipf(1.5, 50_000)
    bloom = build_filter(keys[:50_000], counts, bits_per_event=12)
    levels = read_levels(Ragged.of_lengths(bloom, [len(bloom)]), keys)
    errors = levels - np.pad(quantise(counts), (0, 50_000))
    assert errors.min() == 0
    assert (errors > 0).mean() < 0.015
    assert np.all(np.abs(np.log(dequantise(quantise(counts)) / counts)) < np.log(1.25))


def test_model_beats_unigram_baseline_on_held_out_documents(spark):
    rows = (
        language_model_scores(spark, get_sample_data_dir("sf0.01"))
        .where("held_out")
        .collect()
    )
    assert len(rows) > 100
    assert sum(row.base_score < row.score < 0 for row in rows) > 0.8 * len(rows)
