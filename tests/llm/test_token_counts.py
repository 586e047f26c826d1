"""Tests for prefix token counts and cached encoding, using the tokenizers library as the reference."""

import json
import random
from operator import mul
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import example, given, settings, strategies

from starcast.llm import token_counts
from starcast.llm.kernels import fragments, prefix_counter, vocabulary
from starcast.llm.kernels.prefix_counter import PrefixCounter
from starcast.llm.kernels.tokenizer import CachedTokenizer, load_tokenizer
from starcast.llm.queries import BYTE_BPE, WORD_BPE
from starcast.llm.workers import resolve_tokenizer_path
from tests.llm.support import (
    edge_case_texts,
    encode_with_reference_tokenizer,
    generate_text,
)
from tests.support import assert_same_rows, get_physical_plan

COMBINING_MARKS = "\u0301\u0316\u0323\u0338\u0344\u0345\u0e47\u0f73\u1161\u11ab\ufe0f"
combining_mark_runs = strategies.builds(
    mul, strategies.sampled_from(COMBINING_MARKS), strategies.integers(1, 40)
)

# Combining marks for random sequences. Includes marks that compose with the base character or
# each other, decompose, are never reordered, or are newer than the tokenizer's Unicode version.
COMBINING_MARK_SETS = {
    "two classes": "\u0301\u0316",
    "accents": "".join(map(chr, range(0x300, 0x370))) + "\u0489",
    "greek": "\u0300\u0307\u0313\u0338\u0344\u0345",
    "in the vocabulary": "\u064e\u0650\u0651\u093c\u094d\u0bcd\u0e38\u0e39\u0e48\u0e49",
    "fusing": "\u0301\u0316\u0cc2\u0cc6\u0cd5\u0dca\u0dcf\u0dd9\u0f73\u1161\u11ab",
    "recent": "\u0301\u0316" * 12 + "\u1ac1\u1df9",
}


def count_prefix_tokens(tokenizer_name, text):
    return [
        len(encode_with_reference_tokenizer(tokenizer_name, text[:end]))
        for end in range(len(text) + 1)
    ]


@pytest.fixture(scope="module", params=[WORD_BPE, BYTE_BPE])
def kernels(request):
    tokenizer_json = Path(resolve_tokenizer_path(request.param)).read_bytes()
    return request.param, PrefixCounter(tokenizer_json), CachedTokenizer(tokenizer_json)


@pytest.fixture
def spaced_tokenizer(tmp_path):
    """Write a tokenizer that adds a prefix space, so its input cannot be encoded word by word."""
    config = json.loads(Path(resolve_tokenizer_path(BYTE_BPE)).read_bytes())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "spaced.json").write_text(json.dumps(config))
    return tmp_path / "spaced.json"


@settings(deadline=None, max_examples=200)
@given(strategies.lists(edge_case_texts, min_size=1, max_size=5))
@example(["we're\n\nnot  here <|endoftext|>x", "ab  cd\xa0\nef", "ẹ́'ll"])
def test_prefix_counts_and_token_ids_match_reference(kernels, texts):
    tokenizer_name, counter, tokenizer = kernels
    counts = counter.count(pa.array(texts)).to_pylist()
    assert counts == [count_prefix_tokens(tokenizer_name, text) for text in texts]
    ids = tokenizer.encode(pa.array(texts), end_id=7).to_lists().to_pylist()
    assert ids == [
        [*encode_with_reference_tokenizer(tokenizer_name, text), 7] for text in texts
    ]


@pytest.mark.parametrize("unit", ["a", "é", "|", "'", " ", "7", "中", "<|endoftext|>"])
def test_prefix_counts_handle_very_long_words(kernels, unit):
    tokenizer_name, counter, _ = kernels
    text = unit * (20_001 // len(unit))
    (counts,) = counter.count(pa.array([text])).to_pylist()
    for end in 777, len(text):
        assert counts[end] == len(
            encode_with_reference_tokenizer(tokenizer_name, text[:end])
        )


@pytest.mark.parametrize("mark", ["\u0301", "\u0e47", "\u1161", "\ufe0f"])
def test_prefix_counts_handle_long_combining_mark_runs(kernels, mark):
    tokenizer_name, counter, _ = kernels
    text = f"cafe{mark * 20_000}'s"
    (counts,) = counter.count(pa.array([text])).to_pylist()
    for end in *range(40), 777, len(text):
        assert counts[end] == len(
            encode_with_reference_tokenizer(tokenizer_name, text[:end])
        )


@settings(deadline=None)
@given(
    edge_case_texts,
    strategies.lists(combining_mark_runs, min_size=1, max_size=3),
    edge_case_texts,
)
@example("a", ["\u0316" * 30, "\u0301"], "")
@example("e", ["\u0301" * 30, "\u0323"], "")
def test_prefix_counts_handle_mark_reordering_and_composition_across_runs(
    kernels, prefix, runs, suffix
):
    tokenizer_name, counter, _ = kernels
    text = prefix + "".join(runs) + suffix
    assert counter.count(pa.array([text])).to_pylist() == [
        count_prefix_tokens(tokenizer_name, text)
    ]


@pytest.mark.parametrize("pile", COMBINING_MARK_SETS)
def test_prefix_counts_handle_mixed_combining_marks(kernels, pile):
    tokenizer_name, counter, _ = kernels
    rng = random.Random(pile)
    for base in "", "we're", "a <", "<|endoftext|>", *" I\u03b1\u1ec7\u0e17\u1100":
        first_run, second_run = (
            "".join(rng.choices(COMBINING_MARK_SETS[pile], k=size))
            for size in (120, 40)
        )
        text = f"{base}{first_run}{base}{second_run}'s it"
        assert counter.count(pa.array([text])).to_pylist() == [
            count_prefix_tokens(tokenizer_name, text)
        ]


@pytest.mark.parametrize("pile", COMBINING_MARK_SETS)
def test_counting_scales_linearly_with_combining_marks(kernels, pile):
    tokenizer_name, counter, _ = kernels
    table_cls = prefix_counter._Table

    def count_symbols_read(size):
        text = (
            "e"
            + "".join(random.Random(size).choices(COMBINING_MARK_SETS[pile], k=size))
            + "'s"
        )
        with patch.object(
            table_cls, "extend", autospec=True, side_effect=table_cls.extend
        ) as mock_extend:
            (counts,) = counter.count(pa.array([text])).to_pylist()
        for end in 777, size, len(text):
            assert counts[end] == len(
                encode_with_reference_tokenizer(tokenizer_name, text[:end])
            )
        return sum(len(call.args[1]) for call in mock_extend.call_args_list)

    assert count_symbols_read(4000) < 6 * count_symbols_read(1000)


def test_cache_eviction_does_not_change_counts(kernels, monkeypatch):
    tokenizer_name, counter, _ = kernels
    monkeypatch.setattr(fragments, "CACHED_FRAGMENTS", 10)
    monkeypatch.setattr(vocabulary, "REMEMBERED", 50)
    for seed in range(3):
        text = generate_text(random.Random(seed), 40)
        assert counter.count(pa.array([text])).to_pylist() == [
            count_prefix_tokens(tokenizer_name, text)
        ]


def test_total_tokens_match_reference(documents, odd_rows):
    counts_df = token_counts.with_prefix_counts(
        documents(odd_rows), resolve_tokenizer_path(WORD_BPE)
    )
    expected = [
        (id_, len(encode_with_reference_tokenizer(WORD_BPE, text)))
        for id_, text in odd_rows
    ]
    assert_same_rows(counts_df.select("doc_id", token_counts.total_tokens()), expected)


def test_stored_counts_are_queryable_without_python_udfs(documents, output):
    text = "Unbelievable things, \U0001f600 they're saying."
    counts = count_prefix_tokens(WORD_BPE, text)
    assert counts != sorted(counts)
    counts_df = token_counts.with_prefix_counts(
        documents([(1, text)]), resolve_tokenizer_path(WORD_BPE)
    )
    stored_df = output.table("counted").replace(counts_df)

    budgets = range(counts[-1] + 2)
    truncated_df = stored_df.select(*map(token_counts.truncated_text, [-1, *budgets]))
    max_prefix_lengths = [
        max(end for end, n in enumerate(counts) if n <= budget) for budget in budgets
    ]
    assert list(truncated_df.first()) == [
        "",
        *(text[:end] for end in max_prefix_lengths),
    ]
    assert "Python" not in get_physical_plan(truncated_df)
    prefix_counts = stored_df.select(
        *map(token_counts.tokens_in_prefix, (-1, 9, 999))
    ).first()
    assert list(prefix_counts) == [0, counts[9], counts[-1]]


def test_unsupported_tokenizer_encodes_full_text_and_rejects_prefix_counts(
    documents, spaced_tokenizer
):
    tokenizer_json = spaced_tokenizer.read_bytes()
    text = "one, two.\nthree"
    ids = (
        CachedTokenizer(tokenizer_json)
        .encode(pa.array([text]), end_id=0)
        .values.tolist()
    )
    assert ids == [*load_tokenizer(tokenizer_json).encode(text).ids, 0]
    with pytest.raises(ValueError, match="BPE"):
        token_counts.with_prefix_counts(documents([]), str(spaced_tokenizer))
