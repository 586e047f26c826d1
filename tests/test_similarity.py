"""Test top-N Jaccard similarity search against a brute-force pairwise comparison."""

import random

import pytest
from pyspark.sql import functions as F

from starcast.catalog.predictions import find_similar_apps
from starcast.operators import similarity
from tests.support import assert_same_rows

SCHEMA = "id bigint, tags string, score int"


def search(df, limit, **options):
    tags = F.array_remove(F.split("tags", " "), "")
    matches_df = similarity.most_similar(
        df, tags, "id", [F.desc("score"), "id"], limit, **options
    )
    return matches_df.select("id", "place", "similar_id", "similarity")


def brute_force_top_similar(rows, limit):
    tokenized_rows = [
        (id_, set((tags or "").split()), score) for id_, tags, score in rows
    ]
    for id_, query_tags, _ in tokenized_rows:
        candidates = sorted(
            (-len(query_tags & tags) / len(query_tags | tags), -score, candidate_id)
            for candidate_id, tags, score in tokenized_rows
            if candidate_id != id_ and query_tags & tags
        )
        for rank, (neg_similarity, _, candidate_id) in enumerate(
            candidates[:limit], start=1
        ):
            yield id_, rank, candidate_id, -neg_similarity


@pytest.mark.parametrize("small", [3, 10], ids=["some large sets", "small sets"])
def test_most_similar_matches_brute_force(frame, any_size, small):
    rng = random.Random(4)
    sizes = [rng.choice([0, 1, 1, 2, 3, 3, 4, 7]) for _ in range(300)]
    texts = [" ".join(rng.sample("abcdefghijkl", size)) for size in sizes]
    texts += [None, "alone", "pair x", "pair y", *["a b"] * 100]
    rows = [(id_, text, rng.randrange(3)) for id_, text in enumerate(texts, start=-5)]
    assert_same_rows(
        search(frame(rows, SCHEMA), 4, small=small), brute_force_top_similar(rows, 4)
    )


def test_common_token_does_not_generate_all_candidate_pairs(frame, monkeypatch):
    candidate_dfs = []
    by_subsets = similarity._by_subsets

    def spy_by_subsets(*args):
        candidate_dfs.append(by_subsets(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(similarity, "_by_subsets", spy_by_subsets)
    df = frame([(id_, f"common rare{id_}", 0) for id_ in range(3000)], SCHEMA)
    assert search(df, 2).count() == 2 * 3000
    assert candidate_dfs[0].count() <= 4 * 3000


def test_apps_are_ranked_by_word_set_similarity_then_prediction_then_row_id(frame):
    apps = [
        (1, None, ";Art & Design;Art", 4.0),
        (2, "Twin", "Design;Art", 1.0),
        (3, "Tied", "Art", 4.5),
        (4, "Barely better", "Design", 4.5000001),
        (5, "Better", "Art;", 4.6),
        (6, "Other case", "art;", 5.0),
        (7, "No genres", None, 5.0),
    ]
    scored_df = frame(apps, "row_id bigint, app string, genres string, pred double")
    expected = [
        (1, 1, None, 2, "Twin", 1.0, 1.0),
        (1, 2, None, 5, "Better", 0.5, 4.6),
        (1, 3, None, 3, "Tied", 0.5, 4.5),
        (4, 1, "Barely better", 1, None, 0.5, 4.0),
        (4, 2, "Barely better", 2, "Twin", 0.5, 1.0),
    ]
    assert_same_rows(
        find_similar_apps(scored_df, limit=3).where("row_id IN (1, 4, 6, 7)"), expected
    )
