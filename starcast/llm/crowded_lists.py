"""Bringing together the entries of inverted lists, however long, in built-in operations.

Entries come in groups whose members need not be compared, such as classes that are linked already.
Pages from one template are the hard case: they share many lists without being alike. Such a family
is better treated as one list, in which each two pages meet once, than list by list.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.steps import store

TILE_ENTRIES = 512


def generate_candidate_pairs(entries: DataFrame) -> DataFrame:
    """From ``list``, ``group`` and ``entry``: entries ``a`` and ``b`` of one list and two groups.

    A list's largest group does not read it, so a crowd is never paired with itself. The rest is
    cut into tiles of about ``TILE_ENTRIES`` a side. Filter the result: that happens within each
    tile's join, so a pair that fails is neither shuffled nor stored.
    """
    total, most = F.sum("count"), F.max("count")
    lists = (
        entries.groupBy("list", "group")
        .count()
        .groupBy("list")
        .agg(
            F.max(F.struct("count", "group"))["group"].alias("largest"),
            F.ceil((total - most) / TILE_ENTRIES).alias("height"),
            F.ceil(total / TILE_ENTRIES).alias("width"),
        )
    )
    outsider = F.when(F.col("group") != F.col("largest"), F.col("group")).alias(
        "outsider"
    )
    contested = entries.join(lists.where("height > 0"), "list")
    placed = store(contested.select("list", "height", "width", outsider, "entry"))

    def side(name: str, down: Column, across: Column) -> DataFrame:
        tiled = placed.select("list", down, across, "outsider", "entry")
        return tiled.toDF("list", "down", "across", f"outsider_{name}", name)

    readers = side("a", _hash_to_band("height"), _explode_bands("width")).where(
        "outsider_a IS NOT NULL"
    )
    others = side("b", _explode_bands("height"), _hash_to_band("width"))
    met = readers.join(others.hint("merge"), ["list", "down", "across"])
    return met.where("outsider_b IS NULL OR outsider_a < outsider_b").select("a", "b")


def find_dense_families(postings: DataFrame, members: DataFrame) -> DataFrame:
    """``class`` and ``family``, where one list of all members has fewer meetings than their lists.

    ``postings`` have a ``list`` and a ``class``, and ``members`` a ``class``. A class goes with the
    least class on any of its crowded lists. Those of no dense family have no row.
    """
    shares = store(postings.groupBy("list", "class").count())
    lists = shares.groupBy("list").agg(
        F.min("class").alias("least"), _candidate_pair_count().alias("cost")
    )
    crowded = shares.join(lists.where(F.col("cost") > TILE_ENTRIES), "list")
    families = store(crowded.groupBy("class").agg(F.min("least").alias("family")))

    by_list = (
        shares.join(families, "class")
        .groupBy("family", "list")
        .agg(_candidate_pair_count().alias("saved"))
    )
    sizes = members.groupBy("class").count().join(families, "class")
    both_ways = by_list.drop("list").union(
        sizes.groupBy("family").agg(-_candidate_pair_count())
    )
    dense = (
        both_ways.groupBy("family")
        .agg(F.sum("saved").alias("saved"))
        .where("saved > 0")
    )
    return store(families.join(dense, "family", "semi"))


def _candidate_pair_count() -> Column:
    """The meetings on a list, as an aggregate over the ``count`` of each of its groups."""
    return (F.sum("count") - F.max("count")) * F.sum("count").cast("double")


def _hash_to_band(bands: str) -> Column:
    return F.pmod(F.xxhash64("entry"), F.col(bands))


def _explode_bands(bands: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(bands) - 1))
