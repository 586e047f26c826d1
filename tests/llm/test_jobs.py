"""Test the built-in jobs and the pipeline on the sample corpus and on synthetic data."""

import random
import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pytest

import corpus_pipeline
from starcast.llm import queries, sql
from starcast.llm.__main__ import main
from starcast.llm.token_files import read_token_files
from tests.llm.support import (
    EDGE_CASE_ROWS,
    encode_with_reference_tokenizer,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_sample_data_dir

SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def texts(spark):
    docs_df = queries.read_documents(spark, get_sample_data_dir()).select(
        "doc_id", "text"
    )
    return dict(sorted(docs_df.collect()))


def checksum(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4"))


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.exact_duplicates, sql.EXACT_DUPLICATES),
        (queries.near_duplicate_groups, sql.NEAR_DUPLICATE_GROUPS),
        (queries.filter_interactions, sql.FILTER_INTERACTIONS),
    ],
    ids=["exact", "near", "filters"],
)
def test_job_matches_reference_sql(spark, job, statement):
    data_dir = get_sample_data_dir("sf0.01")
    with duckdb.connect() as connection:
        for table in "documents", "labels":
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(statement)
        actual_df = job(spark, data_dir)
        assert actual_df.columns == expected.columns
        assert_same_rows(actual_df, expected.fetchall())


def test_token_counts_and_files_match_reference_tokenizer(spark, texts):
    token_ids = [
        encode_with_reference_tokenizer(queries.WORD_BPE, text)
        for text in texts.values()
    ]
    sizes = [len(text.encode()) for text in texts.values()]
    expected_counts = [
        (id_, size, len(ids), len(ids) > 2048)
        for id_, size, ids in zip(texts, sizes, token_ids)
    ]
    counts_df = queries.document_token_counts(spark, get_sample_data_dir())
    assert_same_rows(counts_df.drop("chars_within_limit"), expected_counts)

    lengths = [len(ids) + 1 for ids in token_ids]
    checksums = [checksum([*ids, 2]) for ids in token_ids]
    expected_index = zip(texts, accumulate(lengths, initial=0), lengths, checksums)
    assert_same_rows(
        queries.token_file_export(spark, get_sample_data_dir()), expected_index
    )


def test_packed_sequences_match_reference_tokenizer_with_little_padding(spark, texts):
    token_ids = {
        doc_id: [*encode_with_reference_tokenizer(queries.BYTE_BPE, text), 1]
        for doc_id, text in texts.items()
    }
    chunks = queries.packed_sequences(spark, get_sample_data_dir()).collect()
    for chunk in chunks:
        assert chunk.ids_crc32 == checksum(
            token_ids[chunk.doc_id][chunk.start :][: chunk.length]
        )
    total_tokens = sum(chunk.length for chunk in chunks)
    assert total_tokens == sum(map(len, token_ids.values()))
    assert total_tokens > 0.98 * 2048 * len({chunk.sequence_id for chunk in chunks})


def test_every_document_is_sharded_and_round_trips_through_sentence_pieces(
    spark, texts
):
    sizes = [(doc_id, len(text.encode())) for doc_id, text in texts.items()]
    sharded_df = queries.document_shards(spark, get_sample_data_dir())
    assert_same_rows(sharded_df.select("doc_id", "n_bytes"), sizes)
    assert queries.sentence_pieces(spark, get_sample_data_dir()).where(
        "round_trip"
    ).count() == len(texts)


def test_cli_writes_result_table_and_token_files(spark, texts, output):
    main(["token_file_export", get_sample_data_dir(), output.path])
    assert output.table("token_file_export").read().count() == len(texts)
    assert (
        read_token_files(spark, f"{output.path}/token_file_export_files", [3]).count()
        == 1
    )


def test_each_stage_removes_only_targeted_documents(spark, frame, output):
    rng = random.Random(1)
    langs = {"north": "sk vik or ul fj en ba", "south": "ma lo ci an te qu ri"}
    clean = [
        (n, generate_text(rng, 200, langs[lang]), lang)
        for n, lang in enumerate([*langs] * 10)
    ]
    unlabelled = (20, generate_text(rng, 200, langs["south"]), None)
    no_language = [
        (30, None, "north"),
        (31, "404 --- 500", "north"),
        (32, "中文", None),
    ]
    duplicates = [(40, clean[1][1].replace(" ", "", 3), "south"), clean[2]]
    near_duplicates = [
        (50, f"{clean[3][1]} malo", "south"),
        (51, clean[4][1].upper(), "north"),
    ]
    rows = [*clean, unlabelled, *near_duplicates, *duplicates, *no_language]

    docs_df = with_conflicting_columns(frame(rows, SCHEMA))
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), removed in zip(
        filters, (no_language, duplicates, near_duplicates), strict=True
    ):
        filtered_df = output.table(name).replace(stage(spark, docs_df, ""))
        rows = rows[: -len(removed)]
        assert filtered_df.columns == docs_df.columns
        assert_same_rows(filtered_df.select("doc_id", "text", "lang"), rows)
        docs_df = filtered_df
    assert {chunk.doc_id for chunk in pack(spark, docs_df, "").collect()} == set(
        range(21)
    )


def test_language_job_and_pipeline_stage_handle_300_languages(spark, frame, tmp_path):
    rng, rows = random.Random(1), []
    for language in range(300):
        letters = [chr(0x4E00 + 5 * language + offset) for offset in range(5)]
        syllables = " ".join(letters)
        rows += [(generate_text(rng, 60, syllables), f"l{language}") for _ in range(8)]
    docs_df = frame([(doc_id, *row) for doc_id, row in enumerate(rows)], SCHEMA)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    predictions_df = queries.document_languages(spark, str(tmp_path)).join(
        docs_df, "doc_id"
    )
    assert predictions_df.where("lang_pred = lang").count() == len(rows)
    assert corpus_pipeline.keep_known_languages(spark, docs_df, "").count() == len(rows)


def test_language_filter_drops_all_documents_when_none_are_labelled(spark, frame):
    docs_df = frame([(1, generate_text(random.Random(1), 200), None)], SCHEMA)
    assert corpus_pipeline.keep_known_languages(spark, docs_df, "").isEmpty()


@pytest.mark.parametrize(
    ("rows", "kept"),
    [(EDGE_CASE_ROWS, {-(2**62), 3, 4, 5, None}), ([], set())],
    ids=["odd", "empty"],
)
def test_pipeline_handles_edge_case_and_empty_input(spark, frame, tmp_path, rows, kept):
    frame([(*row, "one") for row in rows], SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    first_chunks_df = corpus_pipeline.run_pipeline(spark, str(tmp_path)).where(
        "start = 0"
    )
    assert_same_rows(first_chunks_df.select("doc_id"), zip(kept))
