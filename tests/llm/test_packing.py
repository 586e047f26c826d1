"""Tests for sequence packing: token preservation, sum-of-squares placement and utilization."""

import random
from collections import Counter, defaultdict

from hypothesis import given, settings, strategies

from starcast.llm.kernels.sum_of_squares import Packer, Piece, pack
from starcast.llm.packing import assemble_sequences, pack_documents
from starcast.llm.queries import BYTE_BPE
from starcast.llm.workers import resolve_tokenizer_path
from tests.llm.support import (
    encode_with_reference_tokenizer,
    generate_text,
    unpack_token_ids,
)
from tests.support import assert_same_rows


def get_fill_levels(windows):
    return [sum(piece.length for piece in window) for window in windows]


def sum_of_squares(levels, capacity):
    return sum(
        count**2 for level, count in Counter(levels).items() if 0 < level < capacity
    )


def run_packing(docs_df, **options):
    return pack_documents(docs_df, resolve_tokenizer_path(BYTE_BPE), 1, **options)


@settings(deadline=None)
@given(strategies.lists(strategies.integers(1, 12), max_size=60))
def test_each_placement_minimizes_sum_of_squares(lengths):
    packer = Packer(12)
    for length in lengths:
        before = [*get_fill_levels(packer.windows), 0]
        feasible_indices = [i for i, level in enumerate(before) if level + length <= 12]
        candidates = [
            [*before[:i], before[i] + length, *before[i + 1 :]]
            for i in feasible_indices
        ]
        packer.place(Piece(0, 0, length))
        min_cost = min(sum_of_squares(levels, 12) for levels in candidates)
        assert (
            sum_of_squares(get_fill_levels(packer.windows), 12)
            == min_cost
            == (packer.counts**2).sum()
        )


@settings(deadline=None)
@given(strategies.lists(strategies.integers(1, 50)), strategies.integers(0, 16))
def test_gap_filling_preserves_tokens_and_leaves_at_most_one_underfilled_window(
    lengths, tolerated_gap
):
    windows = pack(lengths, 16, tolerated_gap)
    pieces = [piece for window in windows for piece in window]
    tokens = [
        (document, start + i)
        for document, start, length in pieces
        for i in range(length)
    ]
    assert sorted(tokens) == [
        (doc, i) for doc, n in enumerate(lengths) for i in range(n)
    ]
    assert all(0 < level <= 16 for level in get_fill_levels(windows))
    assert sum(16 - level > tolerated_gap for level in get_fill_levels(windows)) <= 1


def test_packing_without_gap_filling_has_high_utilization_and_no_splits():
    lengths = random.Random(1).choices(range(5, 50), k=5000)
    windows = pack(lengths, 64, tolerated_gap=64)
    assert sum(map(len, windows)) == 5000
    assert sum(lengths) > 0.98 * 64 * len(windows)


def test_pieces_cover_each_token_once_and_are_contiguous(documents, odd_rows):
    pieces = run_packing(
        documents(odd_rows), sequence_tokens=500, stream_bytes=60_000
    ).collect()
    expected = Counter()
    for doc_id, text in odd_rows:
        ids = [*encode_with_reference_tokenizer(BYTE_BPE, text), 1]
        expected.update((doc_id, len(ids), pos, token) for pos, token in enumerate(ids))
    actual, fill_levels = Counter(), defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        indexed_tokens = enumerate(unpack_token_ids(piece.token_ids), piece.start)
        actual.update(
            (piece.doc_id, piece.doc_tokens, pos, token)
            for pos, token in indexed_tokens
        )
        assert (piece.offset, 4 * piece.length) == (
            fill_levels[piece.sequence_id],
            len(piece.token_ids),
        )
        fill_levels[piece.sequence_id] += piece.length
    assert actual == expected
    assert all(level <= 500 for level in fill_levels.values())


def test_packing_is_independent_of_input_partitioning(documents):
    rng = random.Random(2)
    docs_df = documents(
        [(n, generate_text(rng, rng.randint(1, 40))) for n in range(200)]
    )
    options = {"sequence_tokens": 64, "stream_bytes": 10_000}
    assert_same_rows(
        run_packing(docs_df.repartition(5), **options),
        run_packing(docs_df, **options).collect(),
    )


def test_sequences_are_padded_unless_length_is_power_of_two(documents):
    docs_df = documents([(1, "a b c d e f g"), (2, "a b c d e"), (3, "a b")])
    sequences_df = assemble_sequences(
        run_packing(docs_df, sequence_tokens=10), 50_256, sequence_tokens=10
    )
    ids = encode_with_reference_tokenizer(BYTE_BPE, "a b c d e f g")
    expected = [
        (8, [1], [0], [*ids, 1]),
        (9, [2, 3], [0, 6], [*ids[:5], 1, *ids[:2], 1, 50_256]),
    ]
    actual = [
        (*row[1:4], unpack_token_ids(row.token_ids)) for row in sequences_df.collect()
    ]
    assert_same_rows(actual, expected)
