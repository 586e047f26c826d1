"""Connected components by hooking and pointer jumping, in a logarithmic number of joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.steps import store, materialize_and_count


def find_connected_components(
    edges: DataFrame, roots: DataFrame | None = None
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node reachable via the edges ``a``-``b``.

    Nodes that are their own root are omitted. Existing ``roots`` are carried forward, provided the
    edges connect their root nodes. Each iteration merges every node into its smallest neighbour,
    which at least halves a component every two iterations. No task holds an entire component:
    minima are aggregated before the shuffle, and the joins split high-degree nodes across tasks.
    """
    edges, num_edges = materialize_and_count(_deduplicate_edges(edges))
    while num_edges:
        new_roots = _compress_paths(
            edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
        )
        roots = (
            new_roots
            if roots is None
            else store(map_to_roots(roots, "root", new_roots).union(new_roots))
        )
        contracted_edges = map_to_roots(
            map_to_roots(edges, "a", new_roots), "b", new_roots
        )
        edges, num_edges = materialize_and_count(_deduplicate_edges(contracted_edges))
    return edges.toDF("node", "root") if roots is None else roots


def map_to_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their roots."""
    lookup_df = roots.select(F.col("node").alias("_node"), F.col("root").alias("_root"))
    joined_df = df.join(lookup_df, F.col(column) == F.col("_node"), "left")
    return joined_df.withColumn(column, F.coalesce("_root", column)).select(*df.columns)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    return edges.where("a != b").select(*endpoints).distinct()


def _compress_paths(forest: DataFrame) -> DataFrame:
    """Point every node at the root of its tree, halving the depth with each join."""
    forest, changed = store(forest), True
    while changed:
        compressed_df = map_to_roots(
            forest.withColumn("parent", F.col("root")), "root", forest
        )
        compressed_df, changed = materialize_and_count(compressed_df, "root != parent")
        forest = compressed_df.drop("parent")
    return forest
