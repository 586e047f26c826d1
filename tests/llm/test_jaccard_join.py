"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from starcast.llm import families
from starcast.llm.components import find_connected_components
from starcast.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from starcast.llm.kernels import overlaps
from starcast.llm.kernels.ragged import Ragged
from starcast.llm.kernels.words import build_shingle_sets, tokenize_and_hash
from starcast.llm.shingles import choose_required_matches
from tests.llm.support import (
    EDGE_CASE_ROWS,
    edge_case_texts,
    find_similar_pairs,
    generate_text,
    find_component_roots,
    extract_shingles,
)
from tests.support import assert_same_rows


def build_corpus():
    """Build a corpus with near-threshold edit chains, a shared passage and short duplicates."""
    rng, texts = random.Random(5), []
    passage = generate_text(rng, 60)
    for length in (6, 9, 14, 30, 60, 200):
        variants = [generate_text(rng, length).split()]
        for _ in range(30):
            words = list(rng.choice(variants))
            start = rng.randrange(len(words) + 1)
            size = rng.randint(0, 1 + length // 8)
            words[start : start + rng.randint(0, size)] = generate_text(
                rng, size
            ).split()
            variants.append(words)
        texts += map(" ".join, variants)
    texts += [f"{generate_text(rng, rng.randint(5, 25))} {passage}" for _ in range(40)]
    texts += ["A b", "a\tB ", "a b c", "É", "é", "1 2 3 4 5 6 7", "1 2 3 4 5 6 7 8"] * 2
    return [*zip(rng.sample(range(10, 10_000), len(texts)), texts), *EDGE_CASE_ROWS]


ROWS = build_corpus()


def expected_components(rows, percent=75, width=5):
    roots = find_component_roots(find_similar_pairs(rows, percent, width))
    return [
        (id_, len(extract_shingles(text, width)), roots.get(id_, id_))
        for id_, text in rows
    ]


@pytest.fixture(scope="module")
def join(documents):
    return JaccardJoin.of(documents(ROWS), block_bytes=40_000)


def test_components_match_brute_force(join):
    assert_same_rows(join.components(), expected_components(ROWS))


def test_pairs_and_members_cover_all_similar_pairs(join):
    set_ids = {row.doc_id: row.set_id for row in join.members().collect()}
    pairs = find_similar_pairs(ROWS)
    assert all(
        (set_ids[a] == set_ids[b]) == (similarity == 1)
        for (a, b), similarity in pairs.items()
    )
    expected = [
        (a, b, pairs[a, b]) for a, b in pairs if (a, b) == (set_ids[a], set_ids[b])
    ]
    assert 0.75 in pairs.values()
    assert_same_rows(join.pairs(), expected)


def test_required_matches_vary_by_document(join):
    assert join.distinct_sets.select("matches").distinct().count() > 2


def test_custom_parameters_on_large_corpus_code_paths(
    documents, many_tasks, through_relays
):
    join = JaccardJoin.of(
        documents(ROWS[:120]), threshold=0.6, shingle_words=2, block_bytes=1500
    )
    assert_same_rows(
        join.components(), expected_components(ROWS[:120], percent=60, width=2)
    )


def test_deduplication_keeps_first_row_of_each_group_unchanged(documents, odd_rows):
    duplicates = [
        (id_ + 100, f"{text.upper()} ") for id_, text in odd_rows if id_ in (2, 4)
    ]
    docs_df = documents(odd_rows + duplicates)
    assert_same_rows(
        drop_near_duplicates(docs_df), docs_df.where("NOT doc_id <=> 104").collect()
    )


def test_rows_with_same_id_are_kept_or_dropped_together(documents):
    retained_rows = [(1, "one text"), (1, "another")]
    dropped_rows = [(2, "One  text"), (2, "a third")]
    deduped_df = drop_near_duplicates(documents(retained_rows + dropped_rows))
    assert_same_rows(deduped_df.select("doc_id", "text"), retained_rows)


@pytest.fixture
def joined(monkeypatch):
    """Record the number of distinct document pairs joined in each pass."""
    counts, original_verify = [], JaccardJoin._verify

    def spy_verify(self, matched_df):
        counts.append(matched_df.select("a.doc_id", "b.doc_id").distinct().count())
        return original_verify(self, matched_df)

    monkeypatch.setattr(JaccardJoin, "_verify", spy_verify)
    return counts


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(documents, joined):
    rng = random.Random(6)
    page = generate_text(rng, 100)
    docs_df = documents((n, f"{page} {generate_text(rng, 5)}") for n in range(600))
    assert_same_rows(
        JaccardJoin.of(docs_df).components().select("component_id").distinct(), [(0,)]
    )
    assert sum(joined) < 3 * 600


def test_documents_just_below_threshold_are_not_joined_to_entire_cluster(
    documents, joined
):
    rng = random.Random(6)
    page = generate_text(rng, 150).split()

    def replace_words(doc_id, positions):
        return " ".join(
            f"edit{doc_id}" if i in positions else word for i, word in enumerate(page)
        )

    # Texts with one edit all match. Four edits fall just below the threshold but share a prefix.
    near_duplicates = [
        (n, replace_words(n, [rng.randrange(5, 70)])) for n in range(600)
    ]
    below_threshold = [
        (n, replace_words(n, range(80 + n % 10, 140, 15))) for n in range(600, 640)
    ]
    components_df = JaccardJoin.of(
        documents(near_duplicates + below_threshold)
    ).components()
    assert_same_rows(
        components_df, expected_components(near_duplicates + below_threshold)
    )
    assert joined[-1] < len(near_duplicates) * len(below_threshold) / 100


@pytest.fixture
def work(monkeypatch):
    """Count joined postings, materialised candidate pairs and documents sent to tiles."""
    counts = Counter()
    original_candidates = JaccardJoin._candidates
    original_in_cells = families.in_cells

    def spy_candidates(self, matched_df):
        counts.update(
            postings=matched_df.count(),
            candidates=original_candidates(self, matched_df).count(),
        )
        return original_candidates(self, matched_df)

    def spy_in_cells(left_df, right_df, *args):
        counts.update(seats=left_df.count() + right_df.count())
        return original_in_cells(left_df, right_df, *args)

    monkeypatch.setattr(JaccardJoin, "_candidates", spy_candidates)
    monkeypatch.setattr(families, "in_cells", spy_in_cells)
    return counts


def generate_templated_pages(rng, pages, words, every=10):
    """Generate pages from one template, picking one of three variants every `every` words."""
    template = list(enumerate(generate_text(rng, words).split()))
    return [
        " ".join(
            word if i % every else f"{i}{rng.choice('xyz')}" for i, word in template
        )
        for _ in range(pages)
    ]


def test_templated_pages_do_not_materialise_all_pairs(documents, work):
    rows = list(
        enumerate(generate_templated_pages(random.Random(8), pages=400, words=1000))
    )
    assert (
        JaccardJoin.of(documents(rows))
        .components()
        .where("doc_id != component_id")
        .isEmpty()
    )
    assert work["candidates"] < 400 * 399 / 2 / 100
    assert work["postings"] < 400 * 300 and work["seats"] == 2 * 400


def test_cost_scales_linearly_for_two_clusters_just_below_threshold(documents, work):
    def measure_cost(size):
        page = generate_text(random.Random(9), 400).split()
        variant = [
            f"other{i}" if i % 30 == 15 and i < 360 else word
            for i, word in enumerate(page)
        ]
        rows = [
            (n, f"{' '.join(variant if n % 2 else page)} own{n}") for n in range(size)
        ]
        work.clear()
        components_df = JaccardJoin.of(documents(rows)).components()
        assert components_df.where("component_id != doc_id % 2").isEmpty()
        return work.total()

    baseline_cost = measure_cost(600)
    assert measure_cost(1200) < 2.1 * baseline_cost
    assert work["seats"] == 0


def test_components_match_brute_force_with_many_small_tiles(
    documents, many_tasks, monkeypatch
):
    monkeypatch.setattr(families, "TILE_DOCUMENTS", 24)
    monkeypatch.setattr("starcast.llm.jaccard_join._TEAM_READERS", 3)
    rng = random.Random(10)
    texts = [
        *generate_templated_pages(rng, 150, 160, every=13),
        *generate_templated_pages(rng, 90, 100, every=14),
    ]
    texts += [
        f"{left[:300]} {right[200:]}" for left, right in zip(texts[:20], texts[-20:])
    ]
    rows = [*enumerate(rng.sample(texts, len(texts)), 20_000), *ROWS]
    expected = expected_components(rows)
    assert (
        20
        < len({component for id_, _, component in expected[: len(texts)]})
        < len(texts) - 50
    )
    assert_same_rows(JaccardJoin.of(documents(rows)).components(), expected)


@pytest.mark.parametrize("product_speed", [0, 4, 10**6])
def test_matrix_product_and_pairwise_overlap_counts_agree(monkeypatch, product_speed):
    monkeypatch.setattr(overlaps, "_PRODUCT_SPEED", product_speed)
    monkeypatch.setattr(overlaps, "_WORKING_NUMBERS", 64)
    rng = random.Random(11)
    for shape in (0, 3), (1, 1), (9, 20):
        left, right = (
            [rng.sample(range(-9, 30), n % 25) for n in range(size)] for size in shape
        )
        arrays = (
            Ragged.of_lists(pa.array(sets, pa.list_(pa.int64())))
            for sets in (left, right)
        )
        expected = [[len(set(a) & set(b)) for b in right] for a in left]
        assert overlaps.count_overlaps(*arrays).tolist() == expected


def test_connected_components_of_long_path_and_star_with_high_centre_id(frame):
    path = random.Random(7).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 140)),
        (7, 7),
        (500, 500),
    ]
    expected = [
        (node, root)
        for node, root in find_component_roots(edges).items()
        if node != root
    ]
    assert_same_rows(
        find_connected_components(frame(edges, "a bigint, b bigint")), expected
    )


def test_prefix_is_extended_only_when_cheap_and_selective():
    duplicate_freqs = np.full(100, 3)
    incidental_freqs = np.repeat([2, 30], [5, 95])
    assert choose_required_matches(duplicate_freqs, size=100, overlap=75) == 1
    assert 2 < choose_required_matches(incidental_freqs, size=100, overlap=75) <= 8
    assert (
        choose_required_matches(incidental_freqs.repeat(10), size=1000, overlap=750)
        > 30
    )
    incidental_freqs[27:] = 1_000_000
    assert choose_required_matches(incidental_freqs, size=100, overlap=75) == 2


@settings(deadline=None)
@given(strategies.lists(edge_case_texts, min_size=1), strategies.integers(1, 5))
def test_shingle_hashing_preserves_distinct_counts(texts, width):
    hashed = build_shingle_sets(tokenize_and_hash(pa.array(texts)), width)
    shingle_sets = [extract_shingles(text, width) for text in texts]
    assert hashed.lengths().tolist() == [len(shingles) for shingles in shingle_sets]
    assert len(set(hashed.values)) == len(frozenset().union(*shingle_sets))
