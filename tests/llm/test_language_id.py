"""Test language identification on synthetic languages and on the sample corpus."""

import random

import pytest
import zstandard

from starcast.llm import language_id
from starcast.llm.language_id import (
    LanguageDictionaries,
    drop_unidentified,
    identify_languages,
)
from starcast.llm.queries import document_languages, read_documents
from tests.llm.support import EDGE_CASE_ROWS, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, get_sample_data_dir

SYLLABLES = {"north": "sk vik or ul fj en ba", "south": "ma lo ci an te qu ri"}
SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def labelled(frame):
    rng = random.Random(1)
    langs = ["north"] * 300 + ["south"] * 30
    rows = [
        (n, generate_text(rng, 80, SYLLABLES[lang]), lang)
        for n, lang in enumerate(langs)
    ]
    invalid_rows = [
        (900, None, "empty"),
        (901, "123", "digits"),
        (None, "no label", None),
    ]
    return with_conflicting_columns(frame(rows + invalid_rows, SCHEMA))


@pytest.fixture(scope="module")
def dictionaries(labelled):
    return LanguageDictionaries.fit(labelled, docs_per_language=30)


def collect_samples(dictionaries):
    return {
        lang: bytes(sample) for lang, sample in sorted(dictionaries.samples.collect())
    }


def test_sample_is_bounded_and_independent_of_partitioning(labelled, dictionaries):
    samples = collect_samples(dictionaries)
    assert list(samples) == ["north", "south"]
    assert len(samples["north"]) < 2 * len(samples["south"])
    assert (
        collect_samples(LanguageDictionaries.fit(labelled.repartition(5), 30))
        == samples
    )


def test_sampled_rows_contribute_equally_to_small_dictionary(labelled):
    for sample in collect_samples(
        LanguageDictionaries.fit(labelled, 30, dictionary_bytes=900)
    ).values():
        assert [len(excerpt) for excerpt in sample.split(b"\n")] == [29] * 30


def test_dictionaries_round_trip_through_save_and_load(dictionaries, output):
    dictionaries.save(output.table("languages"))
    loaded = LanguageDictionaries.load(output.table("languages"))
    assert collect_samples(loaded) == collect_samples(dictionaries)


def compressed_size(text, sample):
    params = zstandard.ZstdCompressionParameters.from_level(
        6, source_size=4096, dict_size=128 << 10, min_match=5
    )
    dictionary = zstandard.ZstdCompressionDict(sample, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    )
    data = text.lower().encode()
    return sum(
        len(compressor.compress(data[i : i + 4096])) for i in range(0, len(data), 4096)
    )


@pytest.mark.parametrize(
    "group_bytes", [language_id.GROUP_BYTES, 8000], ids=["at once", "by twos"]
)
def test_predictions_match_per_dictionary_compression(frame, monkeypatch, group_bytes):
    monkeypatch.setattr(language_id, "GROUP_BYTES", group_bytes)
    rng = random.Random(4)
    syllables = " ".join(SYLLABLES.values()).split()
    langs = {
        lang: " ".join(rng.sample(syllables, 9)) for lang in ("", "B", "a", "～", "😀")
    }
    rows = [
        (generate_text(rng, n, langs[lang]), lang)
        for lang in langs
        for n in range(1, 90, 4)
    ]
    rows += [
        (generate_text(rng, 2000, " ".join(syllables)).upper(), None),
        *((t, None) for _, t in EDGE_CASE_ROWS),
    ]
    docs_df = with_conflicting_columns(
        frame([(id_, *row) for id_, row in enumerate(rows)], SCHEMA)
    )
    dictionaries = LanguageDictionaries.fit(
        docs_df.where("doc_id % 2 = 0"), dictionary_bytes=4000
    )

    expected = []
    samples = collect_samples(dictionaries)
    for doc_id, (text, _) in enumerate(rows):
        best_lang, margin = "und", 0.0
        if any(map(str.isalpha, text or "")):
            sizes = sorted(
                (compressed_size(text, samples[lang]), lang) for lang in langs
            )
            best_lang = sizes[0][1]
            margin = (sizes[1][0] - sizes[0][0]) / sizes[1][0]
        expected.append(
            (doc_id, best_lang, margin / (margin + 0.01), margin, margin < 0.01)
        )
    predictions_df = identify_languages(docs_df, dictionaries)
    assert_same_rows(
        predictions_df.select("doc_id", "lang_pred", "score", "margin", "rejected"),
        expected,
    )
    assert 10 < sum(row[-1] for row in expected) < len(rows) / 2


def test_prediction_uses_full_text_and_ignores_case(documents, dictionaries):
    rng = random.Random(2)
    north, south = (
        generate_text(rng, 3000, syllables) for syllables in SYLLABLES.values()
    )
    texts = [
        north[:200],
        south[:200].upper(),
        north[:6000] + south,
        south[:6000] + north,
    ]
    predictions = sorted(
        identify_languages(documents(enumerate(texts)), dictionaries).collect()
    )
    assert [row.lang_pred for row in predictions] == [
        "north",
        "south",
        "south",
        "north",
    ]
    assert all(row.score > 0.8 and not row.rejected for row in predictions)


def test_rejects_low_margins_and_texts_without_letters(documents, dictionaries):
    unambiguous_text = generate_text(random.Random(3), 40, SYLLABLES["south"])
    docs_df = documents(
        enumerate([None, "", "12 + 34 = 46!", "中文", "a", unambiguous_text])
    )
    expected = [
        *[("und", 0.0, True)] * 3,
        *[("north", 0.0, True)] * 2,
        ("south", 1.0, False),
    ]
    predictions_df = identify_languages(docs_df, dictionaries)
    actual_df = predictions_df.selectExpr("lang_pred", "round(score, 1)", "rejected")
    assert_same_rows(actual_df, expected)
    assert_same_rows(
        drop_unidentified(docs_df, dictionaries), docs_df.where("doc_id = 5").collect()
    )


def test_every_row_gets_a_prediction(documents, dictionaries, odd_rows):
    predictions_df = identify_languages(documents(odd_rows), dictionaries)
    assert_same_rows(
        predictions_df.where("score BETWEEN 0 AND 1").select("doc_id", "text"), odd_rows
    )


@pytest.mark.parametrize(
    ("learned", "expected"), [("false", "und"), ("lang = 'south'", "south")]
)
def test_handles_fewer_than_two_languages(labelled, learned, expected):
    model = LanguageDictionaries.fit(labelled.where(learned))
    predictions = identify_languages(labelled.where("lang = 'south'"), model).collect()
    assert {(row.lang_pred, row.rejected) for row in predictions} == {
        (expected, expected == "und")
    }


def test_rejects_dictionary_too_large_to_broadcast(labelled):
    with pytest.raises(ValueError, match="at most"):
        LanguageDictionaries.fit(labelled, dictionary_bytes=32 << 20)


def test_held_out_accuracy(spark):
    data_dir = get_sample_data_dir("sf0.01")
    held_out_df = document_languages(spark, data_dir).where("held_out")
    rows = held_out_df.join(read_documents(spark, data_dir), "doc_id").collect()
    assert len(rows) > 200
    assert sum(row.lang_pred == row.lang for row in rows) > 0.98 * len(rows)
    assert not [row.doc_id for row in rows if row.rejected and row.n_chars > 500]
