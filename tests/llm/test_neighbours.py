"""Test approximate nearest neighbour search against brute force."""

import math

import numpy as np
import pytest

from starcast.llm.kernels.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    l2_normalise,
)
from starcast.llm.neighbours import VectorIndex
from starcast.llm.posting_lists import IndexSettings
from starcast.llm.queries import nearest_embeddings
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, get_sample_data_dir

SCHEMA = "vec_id bigint, embedding array<double>"


def find_exact_neighbours(vectors, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    for query_id in query_ids:
        scores = (matrix * matrix[ids == query_id]).sum(axis=1)
        top_k = [i for i in np.lexsort((ids, -scores.round(12))) if ids[i] != query_id][
            :k
        ]
        for rank, i in enumerate(top_k, start=1):
            yield query_id, rank, int(ids[i]), float(scores[i])


def recall(actual, expected):
    scores = {(query_id, vec_id): score for query_id, _, vec_id, score in expected}
    hits = [row for row in actual if (row.query_id, row.vec_id) in scores]
    assert len(actual) == len(scores)
    assert all(
        math.isclose(row.score, scores[row.query_id, row.vec_id]) for row in hits
    )
    return len(hits) / len(scores)


def mean_vectors_scanned(index, queries_df):
    """Return the mean number of vectors scanned per query across its probed posting lists."""
    scanned_df = (
        index.probes(queries_df)
        .select("list")
        .join(index.postings.select("list"), "list")
    )
    return scanned_df.count() / queries_df.count()


def generate_clustered_vectors(seed, clusters, each, length):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(clusters, length)).repeat(each, axis=0)
    return centres + rng.normal(0, 0.2, centres.shape)


def test_high_recall_on_sample_embeddings_without_full_scan(spark):
    data_dir = get_sample_data_dir("sf0.1")
    vectors_df = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        "vec_id", "embedding"
    )
    vectors = dict(vectors_df.collect())
    expected = find_exact_neighbours(
        vectors, [id_ for id_ in vectors if id_ % 50 == 0], 5
    )
    assert recall(nearest_embeddings(spark, data_dir).collect(), expected) >= 0.9
    index = VectorIndex.build(vectors_df, 5)
    n_centroids = len(index.tree.top.value.centroids)
    assert mean_vectors_scanned(
        index, vectors_df.where("vec_id % 50 = 0")
    ) + n_centroids < len(vectors)
    assert index.postings.count() > len(vectors)


@pytest.mark.parametrize(
    ("settings", "levels"),
    [(IndexSettings(), 0), (IndexSettings(sample_numbers=16 * 128, list_rows=150), 2)],
    ids=["within the sample", "far beyond it"],
)
def test_search_scans_under_ten_percent_of_clustered_vectors_with_bounded_lists(
    frame, output, settings, levels
):
    vectors = dict(
        enumerate(
            generate_clustered_vectors(3, clusters=150, each=40, length=16).tolist()
        )
    )
    vectors_df = frame(vectors.items(), SCHEMA)
    VectorIndex.build(vectors_df, 5, settings).save(output)
    index = VectorIndex.load(output)
    queries_df = vectors_df.where("vec_id % 7 = 0")
    expected = find_exact_neighbours(vectors, range(0, 6000, 7), 5)
    assert recall(index.search(queries_df).collect(), expected) >= 0.95
    assert mean_vectors_scanned(index, queries_df) < 600
    assert len(index.tree.lower) >= levels
    assert index.postings.where("ratio = 1").count() == 6000
    assert (
        index.postings.groupBy("list")
        .count()
        .where(f"count > {settings.list_rows}")
        .isEmpty()
    )


def test_search_only_matches_vectors_of_same_dimension(frame, any_size):
    shapes = [(30, 20, 8), (20, 20, 5), (1, 3, 2), (1, 1, 9)]
    points = (
        generate_clustered_vectors(seed, *shape).tolist()
        for seed, shape in enumerate(shapes)
    )
    groups = [dict(enumerate(group, 1000 * i)) for i, group in enumerate(points)]
    vectors_df = frame([row for group in groups for row in group.items()], SCHEMA)
    actual = (
        VectorIndex.build(vectors_df, 5, IndexSettings(list_rows=200))
        .search(vectors_df)
        .collect()
    )
    for group in groups[:3]:
        group_results = [row for row in actual if row.query_id in group]
        assert recall(group_results, find_exact_neighbours(group, group, 5)) >= 0.9
    assert len(actual) == 5 * 1000 + 2 * 3


def test_search_prunes_clusters_and_scans_all_duplicate_vectors(frame, output):
    points = generate_clustered_vectors(1, clusters=60, each=50, length=12)
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = frame(vectors.items(), SCHEMA)
    settings = IndexSettings(sample_numbers=24_000, list_rows=150, cell_rows=40)
    VectorIndex.build(vectors_df, 4, settings).save(output)
    index = VectorIndex.load(output)
    assert index.postings.select("vec_id").distinct().count() == 3000
    assert index.pruning.width < len(index.tree.top.value.centroids)

    actual = index.search(vectors_df.where("vec_id % 2 = 0")).collect()
    assert recall(actual, find_exact_neighbours(vectors, range(0, 3000, 2), 4)) >= 0.95
    assert [row.vec_id for row in sorted(actual) if row.query_id == 6] == [0, 3, 9, 12]


@pytest.mark.parametrize("size", [0, 1, 5])
def test_search_ignores_invalid_rows_and_is_exact_on_small_input(frame, size):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 0.0]),
        (3, [1e300, 1e300]),
        (4, [-1e-320, 0.0]),
    ]
    valid_rows = [*valid_rows, (0, [4.0, 0.0])][:size]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    other_dim_rows = [(9, [1.0, 2.0, 3.0])] * bool(size)
    rows = [
        *valid_rows,
        *valid_rows,
        *enumerate(invalid_vectors, 10),
        *other_dim_rows,
        (None, [1.0, 1.0]),
    ]
    vectors_df = with_conflicting_columns(frame(rows, SCHEMA))
    expected = (
        find_exact_neighbours(dict(valid_rows), dict(valid_rows), 5)
        if valid_rows
        else []
    )
    assert_same_rows(VectorIndex.build(vectors_df, 5).search(vectors_df), expected)


def test_posting_lists_are_balanced_and_boundary_vectors_replicated():
    rng = np.random.default_rng(2)
    points = l2_normalise(rng.normal(size=(6000, 6)) + [2, 0, 0, 0, 0, 0]).astype(
        np.float32
    )
    graph = CentroidGraph.of(fit_balanced_centroids(points, 100, rng))
    list_ids, ratios = graph.assign(points, replicas=3, closure=1.2)
    assert 1 == ratios.min() < ratios.max() < 1.2001
    assert (list_ids[:, 0] == (points @ graph.centroids.T).argmax(axis=1)).mean() > 0.99
    assert np.bincount(list_ids[:, 0]).max() < 2 * 60
    assert 0.1 < (list_ids[:, 1] >= 0).mean() < 0.9
    assert (
        graph.assign(graph.centroids, replicas=3, closure=1.2)[0][:, 1:] == -1
    ).all()
