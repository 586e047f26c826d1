"""Tests for PieceTransducer, using the sentencepiece library as the reference."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings, strategies
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from starcast.llm.kernels.piece_transducer import PieceTransducer
from starcast.llm.piece_coding import decode_pieces, encode_pieces, round_trip_pieces
from starcast.llm.queries import PIECE_BPE
from starcast.llm.workers import resolve_tokenizer_path
from tests.llm.support import edge_case_texts, generate_text
from tests.support import assert_same_rows

# Serialized protobuf fields. Appending one to a model file overrides a single setting.
UNIGRAM_OVERRIDE = b"\x12\x02\x18\x01"
NO_BYTE_FALLBACK_OVERRIDE = b"\x12\x03\x98\x02\x00"
TRIM_WHITESPACE_OVERRIDE = b"\x1a\x02\x20\x01"
KEEP_WHITESPACE_OVERRIDE = b"\x1a\x02\x20\x00"
NO_DUMMY_PREFIX_OVERRIDE = b"\x1a\x02\x18\x00"
DENORMALIZER_OVERRIDE = b"\x2a\x03\x12\x01\x00"


def build_transducer_and_reference(override=b""):
    model_proto = Path(resolve_tokenizer_path(PIECE_BPE)).read_bytes() + override
    return PieceTransducer(model_proto), SentencePieceProcessor(model_proto=model_proto)


@pytest.fixture(scope="module")
def plain():
    return build_transducer_and_reference()


@pytest.fixture(
    scope="module",
    params=[b"", TRIM_WHITESPACE_OVERRIDE, NO_DUMMY_PREFIX_OVERRIDE],
    ids=["as given", "trimming spaces", "without leading space"],
)
def variant(request):
    return build_transducer_and_reference(request.param)


@settings(deadline=None)
@given(strategies.lists(edge_case_texts, min_size=1, max_size=5))
@example([" " * count + "a" for count in range(40)])
def test_shortest_path_encoding_matches_reference(variant, texts):
    transducer, reference = variant
    assert transducer.encode(pa.array(texts)).to_pylist() == [
        reference.encode(t) for t in texts
    ]


@settings(deadline=None)
@given(
    strategies.lists(
        strategies.integers(0, 270) | strategies.integers(0, 31_999), min_size=1
    )
)
@example([218, 2, 140, 0, 218, 140])
def test_decoding_arbitrary_ids_matches_reference(plain, ids):
    transducer, reference = plain
    assert transducer.decode(pa.array([[], ids, []])).to_pylist() == [
        "",
        reference.decode(ids),
        "",
    ]


@pytest.fixture(
    scope="module",
    params=[
        ("nmt_nfkc", TRIM_WHITESPACE_OVERRIDE),
        ("nmt_nfkc", KEEP_WHITESPACE_OVERRIDE),
        ("nfkc_cf", b""),
    ],
    ids=["NFKC", "NFKC keeping spaces", "case folding"],
)
def rewriting(request):
    rule_name, whitespace_override = request.param
    normalizer = SentencePieceNormalizer(
        rule_name=rule_name, add_dummy_prefix=True, escape_whitespaces=True
    )
    return build_transducer_and_reference(
        normalizer.serialized_model_proto() + whitespace_override
    )


@settings(deadline=None)
@given(strategies.lists(edge_case_texts | strategies.text(), min_size=1, max_size=5))
@example(
    ["", "\x01", "\u3000 ¨ ﷺ\n", "ｶﾞ ㍿ ½ e\u0323\u0302", "e", "\u0301", "ﬁ" * 20_000]
)
def test_character_map_normalization_matches_reference(rewriting, texts):
    transducer, reference = rewriting
    assert transducer.encode(pa.array(texts)).to_pylist() == [
        reference.encode(t) for t in texts
    ]


def test_decoding_returns_normalized_text(rewriting):
    transducer, _ = rewriting
    assert transducer.decode(transducer.encode(pa.array(["ﬁｎｅ ②"]))).to_pylist() == [
        "fine 2"
    ]


def test_unigram_model_selects_highest_scoring_path(plain):
    transducer, reference = build_transducer_and_reference(UNIGRAM_OVERRIDE)
    words = generate_text(random.Random(1), 300).split()
    encodings = transducer.encode(pa.array(words)).to_pylist()
    assert encodings != plain[1].encode(words)
    for word, ids in zip(words, encodings):
        assert reference.decode(ids) == word
        assert sum(map(reference.get_score, ids)) == sum(
            map(reference.get_score, reference.encode(word))
        )


def test_rejects_unsupported_models():
    with pytest.raises(ValueError, match="no byte fallback"):
        build_transducer_and_reference(NO_BYTE_FALLBACK_OVERRIDE)
    with pytest.raises(ValueError, match="rewrite decoded text"):
        build_transducer_and_reference(DENORMALIZER_OVERRIDE)


def test_dataframe_encode_decode_round_trip(documents, plain, odd_rows):
    docs_df = documents(odd_rows)
    model_path = resolve_tokenizer_path(PIECE_BPE)
    expected = [
        (id_, plain[1].encode(text or ""), text or "") for id_, text in odd_rows
    ]
    for result_df in decode_pieces(
        encode_pieces(docs_df, model_path), model_path
    ), round_trip_pieces(docs_df, model_path):
        assert_same_rows(result_df.select("doc_id", "piece_ids", "decoded"), expected)


def test_decoding_handles_null_and_unknown_ids(frame):
    ids_df = frame([(None,), ([1, 2],), ([None],), ([99_999],)], "piece_ids array<int>")
    decoded_df = decode_pieces(ids_df, resolve_tokenizer_path(PIECE_BPE)).select(
        "decoded"
    )
    assert_same_rows(decoded_df, [("",), ("",), (" ⁇ ",), (" ⁇ ",)])
