"""Top-k Jaccard similarity search over small sets, without an all-pairs comparison."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.operators.joins import Lookup, join_lookups
from starcast.operators.ordering import Order, top_per_group
from starcast.sources.scratch import checkpoint, spool

# Sets with up to this many items are matched by enumerating all of their subsets.
SMALL_SET_ITEMS = 10


def most_similar(
    rows: DataFrame,
    items: Column,
    key: str,
    order: Order,
    limit: int,
    small: int = SMALL_SET_ITEMS,
) -> DataFrame:
    """Pair each row with its ``limit`` nearest neighbours by Jaccard ``similarity``.

    ``items`` is an array of distinct strings and ``key`` a unique column. The neighbour's columns
    are added as ``similar_<name>``, with its 1-based rank in ``place``; ``order`` breaks ties. Rows
    that share no item are never paired. The result is exact.

    Only the first few rows with a given set can be selected, so the search runs on distinct sets.
    It also avoids joining all sets that share an item: among rows containing a given subset of a
    set, those with the fewest items are most similar, so each subset keeps only a few candidates.
    Only sets with more than ``small`` items are compared with every set that they overlap.
    """
    nonempty_df = rows.withColumn("_items", F.sort_array(items)).where(
        F.size("_items") > 0
    )
    keyed_df = spool(nonempty_df.withColumn("_set", F.to_json("_items")))
    # Keep one extra candidate, since one of them may be a self-match.
    candidates_df = checkpoint(
        top_per_group(keyed_df, ["_set"], order, limit + 1, "_place")
    )
    sets_df = candidates_df.where("_place = 1").select(
        "_set", "_items", F.size("_items").alias("_size")
    )
    candidates_df = candidates_df.select(
        *rows.columns, "_items", F.size("_items").alias("_other_size")
    )

    is_small = F.size("_items") <= small
    pairs_df = _by_subsets(
        sets_df.where(is_small), candidates_df.where(is_small), order, limit + 1
    )
    if not sets_df.where(~is_small).isEmpty():
        pairs_df = pairs_df.unionByName(
            _join_on_shared_items(candidates_df, sets_df.where(~is_small))
        )
        pairs_df = pairs_df.unionByName(
            _join_on_shared_items(
                sets_df.where(is_small), candidates_df.where(~is_small)
            )
        )
    similarity = F.expr("_shared / (_size + _other_size - _shared) AS similarity")
    scored_df = pairs_df.select("_set", *rows.columns, similarity)
    top_matches_df = top_per_group(
        scored_df, ["_set"], [F.desc("similarity"), *order], limit + 1
    )

    renamed_df = top_matches_df.withColumnsRenamed(
        {name: f"similar_{name}" for name in rows.columns}
    )
    rank_key_pairs = F.collect_list(F.struct("place", f"similar_{key}")).over(
        Window.partitionBy("_set")
    )
    ranked_keys = F.sort_array(rank_key_pairs)[f"similar_{key}"]
    neighbour_lookup = Lookup.of(
        renamed_df.withColumn("_ranking", ranked_keys), ["_set"]
    )
    self_rank = F.array_position("_ranking", F.col(key))
    adjusted_rank = F.col("place") - self_rank.between(1, F.col("place")).cast("int")
    neighbours_df = join_lookups(keyed_df.drop("_items"), neighbour_lookup).where(
        F.col("place") != self_rank
    )
    return (
        neighbours_df.withColumn("place", adjusted_rank)
        .where(F.col("place") <= limit)
        .drop("_set", "_ranking")
    )


def _by_subsets(
    sets: DataFrame, offers: DataFrame, order: Order, limit: int
) -> DataFrame:
    """Join each set to the top candidates in ``offers`` per subset, adding the intersection size.

    A top candidate for one subset is also a top candidate for every superset that it contains.
    So the largest subset on which a set and a candidate match is their full intersection.
    """
    top_candidates_df = top_per_group(
        _explode_subsets(offers), ["_subset"], ["_other_size", *order], limit, "_place"
    )
    pairs_df = join_lookups(
        _explode_subsets(sets),
        Lookup.of(top_candidates_df.drop("_place", "_shared"), ["_subset"]),
    )
    return pairs_df.groupBy(pairs_df.drop("_subset", "_shared").columns).agg(
        F.expr("max(_shared) _shared")
    )


def _join_on_shared_items(df: DataFrame, large: DataFrame) -> DataFrame:
    """Join each row to every large set that it overlaps, adding the intersection size."""
    df, large = (
        side_df.withColumn("_items", F.explode("_items")) for side_df in (df, large)
    )
    pairs_df = join_lookups(df, Lookup.of(large, ["_items"])).dropna(
        subset=["_size", "_other_size"]
    )
    return pairs_df.groupBy(pairs_df.drop("_items").columns).agg(
        F.count("*").alias("_shared")
    )


def _explode_subsets(rows: DataFrame) -> DataFrame:
    masks_df = rows.withColumn(
        "_mask", F.expr("explode(sequence(1, shiftleft(1, size(_items)) - 1))")
    )
    subset = F.to_json(F.expr("filter(_items, (item, at) -> bit_get(_mask, at) = 1)"))
    subsets_df = masks_df.withColumns(
        {"_subset": subset, "_shared": F.bit_count("_mask")}
    )
    return subsets_df.drop("_items", "_mask")
