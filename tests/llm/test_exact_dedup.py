"""Test that exact deduplication does not depend on which groups are treated as heavy hitters."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from starcast.llm.exact_dedup import (
    drop_exact_duplicates,
    find_heavy_hitter_survivors,
    mark_duplicates,
    misra_gries,
)
from tests.llm.support import EDGE_CASE_ROWS
from tests.support import assert_same_rows

TEXT_VARIANTS = ["a b", "ab", "a\tb", " a b\n", "a\x0b\x0c\rb", "A b", "a\xa0b"]
ROWS = [
    *EDGE_CASE_ROWS,
    *enumerate(random.Random(1).choices(TEXT_VARIANTS, k=300), 100),
    *((n, f"text {n // 2}") for n in range(1000, 1200)),
    *[(7, "crowd of one row"), (None, "crowd of one row")] * 40,
]


def expected_duplicate_flags(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        normalised = b"".join((text or "").encode().split())
        groups[hashlib.sha256(normalised).hexdigest()].append((doc_id, text))
    for digest, group in groups.items():
        group.sort(key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0))
        for rank, row in enumerate(group):
            yield row, (row[0], group[0][0], len(group), rank == 0, digest)


@pytest.mark.parametrize(
    ("rows", "counters", "heavy_from"),
    [(ROWS, 20, 2), (ROWS, 10_000, 1), (ROWS, 1, 1000), ([], 20, 2)],
    ids=["some heavy", "all heavy", "none heavy", "no rows"],
)
def test_marks_and_drops_duplicates(documents, rows, counters, heavy_from):
    docs_df = documents(rows).repartition(3)
    expected = list(expected_duplicate_flags(rows))
    assert_same_rows(
        mark_duplicates(docs_df, counters, heavy_from), [flags for _, flags in expected]
    )
    deduped_df = drop_exact_duplicates(docs_df, counters, heavy_from)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [row for row, flags in expected if flags[3]],
    )


def test_only_verified_heavy_hitters_are_broadcast(spark):
    digests_df = spark.range(3000, numPartitions=6).selectExpr(
        "id AS doc_id",
        "id % 7 AS length",
        "binary(string(CASE WHEN id % 3 = 0 THEN -1 WHEN id % 15 = 1 THEN -2 ELSE id END)) digest",
    )
    assert_same_rows(
        find_heavy_hitter_survivors(digests_df, 3000, counters=25, min_copies=2),
        [(b"-1", 1000, 6, 6)],
    )


@settings(deadline=None)
@given(strategies.lists(strategies.lists(strategies.integers(-4, 12), min_size=1)))
def test_misra_gries_respects_size_and_error_bounds(batches):
    exact_counts = Counter(key for batch in batches for key in batch)
    summary = dict(zip(*misra_gries(map(np.array, batches), counters=3)))
    assert len(summary) <= 3
    assert all(
        0 <= n - summary.get(key, 0) <= exact_counts.total() / 4
        for key, n in exact_counts.items()
    )
