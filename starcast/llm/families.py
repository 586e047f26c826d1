"""Skew handling in the Jaccard join, for documents that share hot posting lists.

Pages generated from the same template share hundreds of prefix shingles without being similar, so
joining their postings would produce hundreds of rows per pair. Instead, each such family is split
into tiles of bounded size. A task takes two tiles, counts prefix matches for all their pairs at
once, verifies the candidates with enough matches, and returns only newly connected components.

The choice of families does not affect the result, as the postings join handles cross-family pairs.
"""

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.blocks import in_cells
from starcast.llm.kernels.overlaps import find_linked_components
from starcast.llm.steps import store
from starcast.llm.workers import Columns

# A posting list is hot if it has more than this many cross-component pairs.
HOT_KEY_PAIR_THRESHOLD = 256
TILE_DOCUMENTS = 1024
TILE_SHINGLES = 1 << 20

# Approximate number of tiled pair comparisons that cost as much as one joined pair of postings.
_PAIRS_PER_POSTING = 16
_MAX_HOPS = 2


def count_cross_group_pairs(sizes: str) -> Column:
    """Return an aggregate that counts cross-group pairs from a column of group sizes."""
    return F.expr(f"(pow(sum({sizes}), 2) - sum(pow({sizes}, 2))) / 2")


def find_families(postings: DataFrame) -> DataFrame:
    """Return ``component``, ``family`` and ``party`` for the components to join in tiles.

    A family groups the components within a few hops of one component via hot posting lists. A
    multi-tile family is kept only if its lists have enough pairs to make tiling cheaper. Within a
    family, each large component is its own subgroup (``party``), and the rest share one subgroup.
    """
    hot_postings = postings.where(F.col("n_pairs") > HOT_KEY_PAIR_THRESHOLD)
    posting_counts = store(hot_postings.groupBy("shingle", "component").count())
    labelled = posting_counts.withColumn("label", F.col("component"))
    for _ in range(_MAX_HOPS):
        shingle_labels = store(
            labelled.groupBy("shingle").agg(F.expr("min(label) AS label"))
        )
        neighbour_labels = posting_counts.join(shingle_labels, "shingle").groupBy(
            "component"
        )
        labels = store(neighbour_labels.agg(F.expr("min(label) AS label")))
        labelled = posting_counts.join(labels, "component")

    pair_counts = labelled.groupBy("label", "shingle").agg(
        count_cross_group_pairs("count").alias("spared")
    )
    avoided_pairs = pair_counts.groupBy("label").agg(F.sum("spared").alias("spared"))
    sizes = postings.groupBy("component").agg(F.count_distinct("doc_id").alias("size"))
    components = store(sizes.join(labels, "component"))
    family_stats = components.groupBy("label").agg(
        F.min("component").alias("family"),
        F.sum("size").alias("members"),
        count_cross_group_pairs("size").alias("pairs"),
    )
    should_tile = F.expr(
        f"members <= {TILE_DOCUMENTS} OR pairs <= {_PAIRS_PER_POSTING} * spared"
    )
    families = store(
        family_stats.join(avoided_pairs, "label")
        .where(should_tile)
        .select("label", "family")
    )
    large_component = F.when(F.col("size") > TILE_DOCUMENTS // 4, F.col("component"))
    subgroup = F.struct("family", large_component.alias("component")).alias("party")
    return store(
        components.join(families, "label").select("component", "family", subgroup)
    )


def find_intra_family_links(
    postings: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return component pairs (``a``, ``b``) that transitively cover all links within families.

    ``postings`` holds the postings where a pair's first match can occur, with their subgroup
    (``party``). They are flagged ``early`` if this also applies to the smaller set of a pair. Two
    subgroups are compared only if they share such a posting list, so two large, slightly different
    groups of near-duplicates are pruned without comparing their documents.
    """
    posting_lists = postings.groupBy("party.family", "shingle", "party").agg(
        F.some("early").alias("early")
    )
    posting_lists = store(posting_lists)
    early_postings = posting_lists.where("early").select(
        "family", "shingle", F.col("party").alias("other")
    )
    may_link = F.expr("party != other OR party.component IS NULL")
    matches = posting_lists.join(early_postings, ["family", "shingle"]).where(may_link)
    subgroup_pairs = matches.selectExpr(
        "least(party, other) AS a", "greatest(party, other) AS b"
    ).distinct()

    members = postings.select("doc_id", "component", "party", "n_shared").distinct()
    tiles_needed = F.greatest(
        F.count("*") / TILE_DOCUMENTS, F.sum("n_shared") / TILE_SHINGLES
    )
    tile_counts = store(
        members.groupBy("party").agg(F.ceil(tiles_needed).alias("tiles"))
    )
    tile_pairs = subgroup_pairs
    for side in "ab":
        tiles = tile_counts.selectExpr(
            f"party {side}", f"explode(sequence(0, tiles - 1)) tile_{side}"
        )
        tile_pairs = tile_pairs.join(tiles, side)
    tile_pairs = store(tile_pairs.where("a != b OR tile_a <= tile_b"))

    tile_id = F.pmod(F.xxhash64("doc_id"), "tiles")
    tiled_docs = store(
        members.join(tile_counts, "party")
        .withColumn("tile", tile_id)
        .join(shingle_sets, "doc_id")
    )

    def build_join_side(side: str) -> DataFrame:
        renamed = tiled_docs.withColumnsRenamed({"party": side, "tile": f"tile_{side}"})
        return renamed.join(tile_pairs, [side, f"tile_{side}"])

    def compare_tiles(left: pa.Table, right: pa.Table) -> Columns:
        return dict(zip("ab", find_linked_components(left, right, threshold).T.copy()))

    return in_cells(
        build_join_side("a"),
        build_join_side("b"),
        tile_pairs.columns,
        compare_tiles,
        "a bigint, b bigint",
    )
