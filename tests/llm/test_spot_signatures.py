"""Tests for SpotSigs against a pure-Python extractor and brute-force pairwise matching."""

import random
from itertools import combinations

import pytest
import regex
from pyspark.sql import functions as F

from starcast.llm.crowded_lists import generate_candidate_pairs
from starcast.llm.spot_signatures import (
    SpotSigs,
    most_common_words,
    from_fingerprint,
    to_fingerprint,
)
from tests.llm.support import EDGE_CASE_ROWS, generate_text, find_component_roots
from tests.support import assert_same_rows, get_physical_plan


def extract_spot_signatures(text, spots=SpotSigs()):
    words = regex.findall(r"[\p{L}\p{N}\p{M}]+", (text or "").lower())
    anchor_starts = [
        (word, pos + 1) for pos, word in enumerate(words) if word in spots.anchors
    ]
    default_starts = [
        ("", pos) for pos in ([0] if anchor_starts else range(len(words)))
    ]
    signatures = set()
    for anchor, pos in default_starts + anchor_starts:
        content_words = []
        while (
            pos < len(words)
            and len(content_words) < spots.chain_length * spots.spot_distance
        ):
            content_words += [words[pos]] * (words[pos] not in spots.anchors)
            pos += 1
        signatures.add(
            (anchor, *content_words[spots.spot_distance - 1 :: spots.spot_distance])
        )
    return signatures


def generate_article(rng, num_words):
    stopwords = ["the", "of", "and", "is", "und", "à"]
    content_words = generate_text(rng, num_words).split()
    return [
        rng.choice(stopwords) if rng.random() < 0.3 else word for word in content_words
    ]


def build_corpus():
    """Build successively edited documents of varied lengths, above and below the similarity threshold."""
    rng, texts = random.Random(1), []
    for length in 4, 10, 25, 60, 150:
        variants = [generate_article(rng, length)]
        for _ in range(25):
            words = list(rng.choice(variants))
            pos = rng.randrange(len(words) + 1)
            size = rng.randint(0, length)
            words[pos : pos + rng.randint(0, length)] = generate_article(rng, size)
            variants.append(words)
        texts += map(" ".join, variants)
    texts += [
        "The",
        "THE!",
        "of the",
        "Home | News | Shop",
        "home, news; shop",
        "Привет мир",
    ] * 2
    return [*zip(rng.sample(range(10, 10_000), len(texts)), texts), *EDGE_CASE_ROWS]


ROWS = build_corpus()


def expected_components(rows, percent):
    signature_sets = sorted(
        {
            id_: extract_spot_signatures(text) for id_, text in rows if id_ is not None
        }.items()
    )
    roots = find_component_roots(
        (a, b)
        for (a, set_a), (b, set_b) in combinations(signature_sets, 2)
        if set_a and 100 * len(set_a & set_b) >= percent * len(set_a | set_b)
    )
    return [
        (id_, len(extract_spot_signatures(text)), roots.get(id_, id_))
        for id_, text in rows
    ]


@pytest.fixture
def compared(monkeypatch):
    """Record how many distinct candidate pairs each pass joins to their signature sets."""
    pair_counts, original_links = [], SpotSigs._links

    def record_pair_count(self, pairs_df, signatures_df):
        pair_counts.append(pairs_df.distinct().count())
        return original_links(self, pairs_df, signatures_df)

    monkeypatch.setattr(SpotSigs, "_links", record_pair_count)
    return pair_counts


def test_signature_chains_skip_stopwords():
    actual = extract_spot_signatures("At a rally to kick off a weeklong campaign")
    chains = {("", "rally", "kick"), ("at", "rally", "kick"), ("a", "rally", "kick")}
    assert actual == chains | {("to", "kick", "off"), ("a", "weeklong", "campaign")}


@pytest.mark.parametrize(
    "spots", [SpotSigs(), SpotSigs(frozenset({"the", "of"}), 3, 2)]
)
def test_hashes_match_chains_and_round_trip_through_fingerprint(documents, spots):
    signatures = spots.signatures(F.col("text"))
    round_tripped = from_fingerprint(to_fingerprint(signatures))
    signature_rows = documents(ROWS).select("text", signatures, round_tripped).collect()
    results = [
        (extract_spot_signatures(text, spots), hashes, restored)
        for text, hashes, restored in signature_rows
    ]
    assert all(hashes == restored == sorted(hashes) for _, hashes, restored in results)
    assert all(len(chains) == len(hashes) for chains, hashes, _ in results)
    for (chains, hashes, _), (other_chains, other_hashes, _) in combinations(
        results, 2
    ):
        assert len(chains & other_chains) == len(set(hashes) & set(other_hashes))


def test_fingerprint_is_robust_to_boilerplate(frame):
    rng, spots = random.Random(2), SpotSigs()
    # End each article with content words so its last chains do not extend into the footer.
    article, other_article = (
        " ".join(generate_article(rng, 200)) + " full stop" for _ in range(2)
    )
    menu, footer = (
        generate_text(rng, 300, "ho me ne ws").replace(" ", " | ") for _ in range(2)
    )
    page_pairs = [
        (f"{menu} {article}", f"{article} {footer}"),
        (f"{menu} {article}", f"{menu} {other_article}"),
    ]
    pairs_df = frame(page_pairs, "a string, b string").repartition(1)
    similarity_df = pairs_df.select(
        spots.likeness(*(spots.signatures(F.col(name)) for name in "ab"))
    )
    same_menu_score, same_article_score = sorted(
        similarity for (similarity,) in similarity_df.collect()
    )
    assert same_menu_score < 0.05 and same_article_score > 0.9
    assert "Python" not in get_physical_plan(similarity_df)


@pytest.mark.parametrize("threshold", [0.1, 0.44, 0.75, 1.0])
def test_length_filter_only_prunes_pairs_below_threshold(spark, threshold):
    sizes_df = spark.range(150 * 150).selectExpr(
        "int(id div 150) AS small", "int(id % 150) AS large"
    )
    nested_sets = (
        F.expr(f"slice(sequence(1L, 150L), 1, {name})") for name in sizes_df.columns
    )
    similarity = SpotSigs(threshold=threshold).likeness(*nested_sets)
    rows = sizes_df.where("small <= large").select("*", similarity).collect()
    scores = [
        (small / large if large else 1.0, actual) for small, large, actual in rows
    ]
    assert all(
        actual == jaccard or (actual == 0 and jaccard < threshold)
        for jaccard, actual in scores
    )
    assert any(actual < jaccard for jaccard, actual in scores)


@pytest.mark.parametrize("percent", [44, 75])
def test_clusters_match_brute_force_connected_components(documents, request, percent):
    if percent == 75:
        request.getfixturevalue("many_tasks")
    expected = expected_components(ROWS, percent)
    assert_same_rows(
        SpotSigs(threshold=percent / 100).classes(documents(ROWS)), expected
    )


def test_clusters_separate_crawls_from_stored_fingerprints(documents, frame, output):
    fingerprints_df = frame([(-77, None)], "doc_id bigint, fingerprint string")
    for name, rows in ("earlier", ROWS[::2]), ("later", ROWS[1::2]):
        fingerprints_df = fingerprints_df.union(
            output.table(name).replace(SpotSigs().fingerprints(documents(rows)))
        )
    actual_df = SpotSigs(threshold=0.6).classes_of_fingerprints(
        fingerprints_df.withColumn("spots", F.lit(1))
    )
    assert_same_rows(actual_df, expected_components([*ROWS, (-77, None)], 60))


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(documents, compared):
    rng = random.Random(3)
    page = generate_article(rng, 150)
    docs_df = documents(
        (id_, " ".join(page + generate_article(rng, 9))) for id_ in range(500)
    )
    assert_same_rows(SpotSigs().classes(docs_df).select("class_id").distinct(), [(0,)])
    assert sum(compared) < 4 * 500


def test_clusters_templated_pages_without_enumerating_all_pairs(
    documents, compared, monkeypatch
):
    monkeypatch.setattr("starcast.llm.crowded_lists.TILE_ENTRIES", 40)
    rng = random.Random(4)
    template = list(enumerate(generate_article(rng, 400)))

    def generate_page():
        words = (
            word if pos % 4 else rng.choice("aabc") + str(pos) for pos, word in template
        )
        return " ".join(words)

    rows = [(id_, generate_page()) for id_ in range(200)]
    expected = expected_components(rows, 44)
    assert 20 < len({class_id for *_, class_id in expected}) < 190
    assert_same_rows(SpotSigs().classes(documents(rows)), expected)
    num_leader_pairs, num_posting_list_pairs = compared
    assert num_leader_pairs < 15 * len(rows) and num_posting_list_pairs < len(rows)


def test_cross_group_pairs_are_generated_once_per_posting_list(frame, monkeypatch):
    monkeypatch.setattr("starcast.llm.crowded_lists.TILE_ENTRIES", 4)
    rows = [(entry % 2, min(entry % 7, 3), entry) for entry in range(60)] + [
        (2, 0, 0),
        (2, 0, 1),
    ]
    pairs_df = generate_candidate_pairs(frame(rows, "list int, group int, entry int"))
    expected = [
        (a[2], b[2]) for a, b in combinations(rows, 2) if a[0] == b[0] and a[1] != b[1]
    ]
    assert_same_rows(pairs_df.select(F.least("a", "b"), F.greatest("a", "b")), expected)
    assert "Python" not in get_physical_plan(pairs_df)


def test_empty_input_has_no_clusters_or_common_words(documents):
    assert SpotSigs().classes(documents([])).isEmpty()
    assert most_common_words(documents([]), 3) == set()


def test_anchors_can_be_derived_from_most_common_words(documents):
    docs_df = documents([(1, "И кот и пёс, и я"), (2, None), (3, "я и он")])
    assert most_common_words(docs_df, 3) == {"и", "я", "кот"}
