"""Test the term matrix against plain word counts and the filter audit against brute force."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from starcast.llm.filter_audit import (
    FilterThresholds,
    audit_filter_orders,
    evaluate_filters,
)
from starcast.llm.term_matrix import TermMatrix
from tests.llm.support import EDGE_CASE_ROWS, generate_text, with_conflicting_columns
from tests.support import assert_same_rows

SCHEMA = "doc_id bigint, text string, source string"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_numbered_words(count, distinct=None):
    return " ".join(f"w{i % (distinct or count)}" for i in range(count))


def find_filter_failures(rows):
    for doc_id, text, source in rows:
        text, words = text or "", split_on_whitespace(text)
        same_text_ids = [
            id_
            for id_, other_text, _ in rows
            if (other_text or "") == text and id_ is not None
        ]
        conditions = [
            len(words) < 200,
            100 * len(set(words)) < 50 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            re.search(r"[#$%&*|]", text),
            doc_id is not None and doc_id > min(same_text_ids),
        ]
        yield doc_id, source or "", {
            filter_id for filter_id, fails in zip("ABCDE", conditions) if fails
        }


def brute_force_audit(rows, labels):
    good_ids = {doc_id for doc_id, quality, _ in labels if quality == 1} - {None}
    toxic_ids = {doc_id for doc_id, _, toxic in labels if toxic == 1} - {None}
    results = list(find_filter_failures(rows))
    for source in {source for _, source, _ in results}:
        docs, steps, shapley = (
            [doc for doc in results if doc[1] == source],
            [],
            Counter(),
        )
        for order in map("".join, permutations("ABCDE")):
            remaining = docs
            for step, filter_id in enumerate(order, start=1):
                removed = [
                    doc_id for doc_id, _, failed in remaining if filter_id in failed
                ]
                remaining = [doc for doc in remaining if filter_id not in doc[2]]
                failing = [failed for _, _, failed in docs if filter_id in failed]
                counts = len(remaining), len(removed), len(failing) - len(removed)
                removed_by_label = [
                    sum(doc_id in ids for doc_id in removed)
                    for ids in (good_ids, toxic_ids)
                ]
                steps.append(
                    (
                        filter_id,
                        (
                            source,
                            order,
                            step,
                            *counts,
                            failing.count({filter_id}),
                            *removed_by_label,
                        ),
                    )
                )
                shapley[filter_id] += len(removed)
        yield from ((*row, shapley[filter_id]) for filter_id, row in steps)


def test_term_matrix_stores_all_counts_with_shared_vocabulary(
    documents, through_relays
):
    rng = random.Random(1)
    rows = [
        *enumerate((f"Case case {generate_text(rng, 80)}" for _ in range(60)), 10),
        *EDGE_CASE_ROWS,
    ]
    matrix = TermMatrix.of(documents(rows), ["count"], block_bytes=20_000)
    dictionary = matrix.dictionary().collect()
    id_to_term = dict(dictionary)
    assert len(id_to_term) == len(dictionary)
    assert sorted(id_to_term.values()) == sorted(
        {word for _, text in rows for word in split_on_whitespace(text)}
    )
    assert 0 <= min(id_to_term) <= max(id_to_term) < 2 * len(id_to_term)

    shards, actual = matrix.shards().collect(), []
    for shard in shards:
        for row, start, end in zip(
            shard.rows, shard.indptr[:-1], shard.indptr[1:], strict=True
        ):
            term_ids = shard.indices[start:end]
            assert term_ids == sorted(set(term_ids)) and row["count"] == "other"
            term_counts = zip(map(id_to_term.get, term_ids), shard.counts[start:end])
            actual.append((row.doc_id, sorted(term_counts)))
    assert len(shards) > 5
    assert_same_rows(
        actual,
        [
            (id_, sorted(Counter(split_on_whitespace(text)).items()))
            for id_, text in rows
        ],
    )
    repartitioned_matrix = TermMatrix.of(
        documents(rows).repartition(5), block_bytes=20_000
    )
    assert dict(repartitioned_matrix.dictionary().collect()) == id_to_term


def test_document_exactly_at_threshold_passes(frame):
    expected = [
        (make_numbered_words(200), ""),
        (make_numbered_words(199), "A"),
        (make_numbered_words(199) + "\xa0joined", "A"),
        (make_numbered_words(200, distinct=100), ""),
        (make_numbered_words(201, distinct=100), "B"),
        ("AÉ" + "😀" * 48, "A"),
        ("AÉ" + "😀" * 47, "AC"),
        *((f"a{symbol}", "AD") for symbol in "#$%&*|"),
        (None, "A"),
        ("", "AE"),
        (" ", "A"),
        (make_numbered_words(200), "E"),
    ]
    docs_df = frame(
        [(doc_id, text, None) for doc_id, (text, _) in enumerate(expected)], SCHEMA
    )
    actual = evaluate_filters(docs_df).orderBy("doc_id").collect()
    assert [row.failed for row in actual] == [failed for _, failed in expected]


def test_thresholds_are_configurable(frame):
    docs_df = frame([(1, "a a A]", "web"), (2, "a # b", "web")], SCHEMA)
    thresholds = FilterThresholds(3, 70, 20, "]^")
    results_df = evaluate_filters(docs_df, part="doc_id", limits=thresholds)
    assert_same_rows(results_df, [(1, "1", 3, 2, "BD"), (2, "2", 3, 3, "")])


def test_audit_matches_brute_force_for_every_filter_order(frame, any_size):
    rng = random.Random(2)
    bodies = [
        make_numbered_words(250),
        make_numbered_words(250, 20),
        make_numbered_words(30),
        "same",
    ]
    bodies += [*bodies, *map(str.upper, bodies)]
    texts = [rng.choice(bodies) + rng.choice(["", " |", " x"]) for _ in range(150)]
    rows = [
        *EDGE_CASE_ROWS,
        (None, "same"),
        *zip(rng.sample(range(10, 900), 150), texts),
    ]
    rows = [(*row, rng.choice(["hot", "hot", "hot", "Hot", "", None])) for row in rows]
    rows.append((1000, make_numbered_words(300), "spotless"))
    ids = [None, 99_999, *(row[0] for row in rng.choices(rows, k=150))]
    labels = [
        (doc_id, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for doc_id in ids
    ]

    results_df = evaluate_filters(
        with_conflicting_columns(frame(rows, SCHEMA)), block_bytes=50_000
    )
    audit_df = audit_filter_orders(
        results_df,
        with_conflicting_columns(frame([*labels, (None, 1, 1)], LABELS_SCHEMA)),
    )
    assert_same_rows(audit_df, brute_force_audit(rows, labels))


@pytest.mark.parametrize("rows", [[], [(1, None, None)]], ids=["no rows", "no words"])
def test_audit_handles_input_without_words_or_labels(frame, rows):
    audit_df = audit_filter_orders(
        evaluate_filters(frame(rows, SCHEMA)), frame([], LABELS_SCHEMA)
    )
    assert_same_rows(audit_df, brute_force_audit(rows, []))
