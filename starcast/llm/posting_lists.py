"""Balanced posting lists and the centroid graphs that route vectors to them.

The root graph is fitted on a bounded sample and broadcast. It covers vectors of the most common
dimension; every other dimension starts as a single list. Oversized lists are split recursively:
each gets its own graph, fitted in a task and stored as a row. Only clusters of duplicate or
near-duplicate vectors remain oversized, since centroids cannot separate them.

A row's ``ratio`` for a list is its distance to that list's centroid divided by its distance to the
nearest centroid, multiplied across levels. It is 1 for exactly one list.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.blocks import in_cells
from starcast.llm.kernels.centroids import CentroidGraph, as_matrix
from starcast.llm.kernels.words import mix_hashes
from starcast.llm.steps import store, materialize_and_count
from starcast.llm.workers import Columns, make_column_udf, repartition_if_small
from starcast.operators.joins import Lookup, join_lookups

# Target lists this many times smaller than the limit, since a sample only roughly balances them.
_SLACK = 4

# Maps (graph, vectors, cumulative ratios) to each vector's list ids and distance ratios.
# Both outputs are matrices, and a list id of -1 means no assignment.
CentroidSelector = Callable[
    [CentroidGraph, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
]


@dataclass(frozen=True)
class IndexSettings:
    """Index build settings.

    ``sample_numbers``  Training sample budget per graph, as rows times dimension. The graph's
                        centroids hold at most a sixteenth as many values.
    ``list_rows``       Row count above which a posting list is split.
    ``replicas``        Maximum number of lists that one graph assigns a vector to.
    ``closures``        Candidate distance ratio thresholds for replicating boundary vectors. The
                        one that needs the fewest comparisons is used.
    ``cell_rows``       Approximate maximum number of vectors, and of queries, processed per cell.
    ``target_recall``   Fraction of true neighbours that searches are tuned to find.
    """

    sample_numbers: int = 1 << 23
    list_rows: int = 8192
    replicas: int = 3
    closures: tuple[float, ...] = (1.005, 1.01, 1.02, 1.05, 1.1, 1.2)
    cell_rows: int = 8192
    target_recall: float = 0.98
    seed: int = 1


@dataclass(frozen=True)
class ListTree:
    """The broadcast root graph (``top``) and a ``(list, graph)`` DataFrame per ``lower`` level."""

    top: Broadcast
    lower: tuple[DataFrame, ...]
    cell_rows: int

    @classmethod
    def grow(
        cls, vectors: DataFrame, settings: IndexSettings
    ) -> tuple["ListTree", DataFrame]:
        """Build the tree and postings: one row per vector and ``list`` within the largest closure."""
        dim_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
        dim, n_rows = dim_counts.orderBy(F.desc("count"), "length").first() or (1, 0)
        root_vectors = vectors.where(F.size("embedding") == dim).withColumn(
            "n_rows", F.lit(n_rows)
        )
        max_sample_rows = 2 * max(settings.sample_numbers // dim, 1)
        sample = (
            _drawn(root_vectors, settings).limit(max_sample_rows).toArrow()["embedding"]
        )
        n_centroids = max(isqrt(n_rows), _SLACK * n_rows // settings.list_rows)
        graph = CentroidGraph.fit(as_matrix(sample, dim), n_centroids, settings.seed)
        tree = cls(
            vectors.sparkSession.sparkContext.broadcast(graph), (), settings.cell_rows
        )

        selector = partial(_assign_to_posting_lists, settings)
        postings = tree._enter(repartition_if_small(vectors), selector)
        while (
            graphs := _fit_graphs_for_oversized_lists(postings, settings)
        ) is not None:
            tree = replace(tree, lower=(*tree.lower, graphs))
            postings = tree._descend(postings, graphs, selector)
        return tree, postings

    def probe(
        self, queries: DataFrame, width: int, ratio: float, at_least: int
    ) -> DataFrame:
        """Return one row per query and ``list`` found within ``ratio`` at the given beam ``width``.

        More lists are added while the selected ones hold fewer than ``at_least`` vectors.
        """
        selector = partial(_probe, width, ratio, at_least)
        probes = self._enter(queries, selector)
        for graphs in self.lower:
            probes = self._descend(probes, graphs, selector)
        return probes

    def _enter(self, df: DataFrame, selector: CentroidSelector) -> DataFrame:
        """Assign rows to root-level posting lists without a shuffle."""
        root_graph = self.top

        def assign_lists(embeddings: pa.Array) -> pa.Array:
            dims = embeddings.value_lengths().to_numpy()
            root_dim = root_graph.value.centroids.shape[1]
            matching_idx = np.flatnonzero(dims == root_dim)
            other_idx = np.flatnonzero(dims != root_dim)
            vectors = as_matrix(embeddings.take(matching_idx), root_dim)
            row_idx, list_ids, ratios = _select_assignments(
                selector, root_graph.value, vectors, np.ones(len(matching_idx))
            )
            row_idx = np.append(matching_idx[row_idx], other_idx)
            order = np.argsort(row_idx, kind="stable")
            columns = np.append(list_ids, -dims[other_idx]), np.append(
                ratios, np.ones(len(other_idx))
            )
            entries = pa.StructArray.from_arrays(
                [column[order] for column in columns], ["list", "ratio"]
            )
            offsets = np.searchsorted(row_idx[order], np.arange(len(dims) + 1))
            return pa.ListArray.from_arrays(offsets, entries)

        return_type = "array<struct<list: bigint, ratio: double>>"
        assignments = make_column_udf(
            df.sparkSession, lambda: assign_lists, return_type
        )("embedding")
        return store(df.withColumn("lists", assignments)).select(
            *df.columns, F.inline("lists")
        )

    def _descend(
        self, df: DataFrame, graphs: DataFrame, selector: CentroidSelector
    ) -> DataFrame:
        """Reassign the rows of each list with a graph to its child lists, in bounded-size buckets."""
        bucket_counts = df.groupBy("list").agg(
            F.ceil(F.count("*") / self.cell_rows).alias("parts")
        )
        split_lists = Lookup.of(bucket_counts.join(graphs, "list", "semi"), ["list"])
        joined = join_lookups(df, split_lists)
        salt = F.pmod(F.xxhash64(F.spark_partition_id(), *df.columns), "parts")
        salted_rows = joined.where("parts IS NOT NULL").withColumn("part", salt)
        all_salts = F.expr("explode(sequence(0L, parts - 1))")
        replicated_graphs = graphs.join(split_lists.table, "list").withColumn(
            "part", all_salts
        )
        column_names = df.columns

        def assign_child_lists(bucket: pa.Table, graph_row: pa.Table) -> Columns:
            graph = CentroidGraph.from_bytes(graph_row["graph"][0].as_py())
            vectors = as_matrix(bucket["embedding"], graph.centroids.shape[1])
            row_idx, list_ids, ratios = _select_assignments(
                selector, graph, vectors, bucket["ratio"].to_numpy()
            )
            parent_hash = mix_hashes(
                graph_row["list"].to_numpy().view(np.uint64) + 2**63
            ).view(np.int64)
            columns = {name: bucket[name].take(row_idx) for name in column_names}
            return columns | {"list": parent_hash + list_ids, "ratio": ratios}

        reassigned = in_cells(
            salted_rows,
            replicated_graphs,
            ["list", "part"],
            assign_child_lists,
            df.schema.toDDL(),
        )
        return store(
            reassigned.unionByName(joined.where("parts IS NULL").drop("parts"))
        )


def _drawn(vectors: DataFrame, settings: IndexSettings) -> DataFrame:
    """Sample from ``n_rows`` vectors by hash, up to roughly the ``sample_numbers`` budget."""
    hash_bucket = F.pmod(
        F.xxhash64("vec_id", "embedding", F.lit(settings.seed)), "n_rows"
    )
    return vectors.where(
        hash_bucket * F.size("embedding") < settings.sample_numbers
    ).distinct()


def _fit_graphs_for_oversized_lists(
    postings: DataFrame, settings: IndexSettings
) -> DataFrame | None:
    list_sizes = postings.groupBy("list").agg(F.count("*").alias("n_rows"))
    oversized = Lookup.of(
        list_sizes.where(F.col("n_rows") > settings.list_rows), ["list"]
    )
    if not oversized.size:
        return None

    def fit_graph(sample: pa.Table, size_row: pa.Table) -> Columns:
        vectors = as_matrix(sample["embedding"], len(sample["embedding"][0]))
        n_centroids = _SLACK * size_row["n_rows"][0].as_py() // settings.list_rows
        graph = CentroidGraph.fit(vectors, n_centroids, settings.seed)
        n_output_rows = int(graph.sizes.max() < 0.9 * graph.sizes.sum())
        return {
            "list": size_row["list"][:n_output_rows],
            "graph": [graph.to_bytes()][:n_output_rows],
        }

    samples = _drawn(join_lookups(postings, oversized), settings)
    fitted = in_cells(
        samples, oversized.table, ["list"], fit_graph, "list bigint, graph binary"
    )
    graphs, n_graphs = materialize_and_count(fitted)
    return graphs if n_graphs else None


def _select_assignments(
    selector: CentroidSelector,
    graph: CentroidGraph,
    vectors: np.ndarray,
    so_far: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices, list ids and ratios, with one entry per vector and selected list."""
    if not len(vectors):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    list_ids, ratios = selector(graph, vectors, so_far[:, None])
    row_idx, ranks = np.nonzero(list_ids >= 0)
    replica_ratios = np.maximum(ratios[row_idx, ranks], np.nextafter(1, 2))
    return (
        row_idx,
        list_ids[row_idx, ranks],
        np.where(ranks > 0, replica_ratios, so_far[row_idx]),
    )


def _assign_to_posting_lists(
    settings: IndexSettings,
    graph: CentroidGraph,
    vectors: np.ndarray,
    so_far: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Assign vectors to posting lists, replicating those near a cluster boundary.

    Replicas are not replicated again, so their count grows additively across levels.
    """
    list_ids, ratios = graph.assign(vectors, settings.replicas, max(settings.closures))
    list_ids[so_far[:, 0] > 1, 1:] = -1
    return list_ids, so_far * ratios


def _probe(
    width: int,
    ratio: float,
    at_least: int,
    graph: CentroidGraph,
    vectors: np.ndarray,
    so_far: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    list_ids, distances = graph.search(vectors, width)
    ratios = so_far * (distances / distances[:, :1])
    sizes = graph.sizes[list_ids]
    below_minimum = np.cumsum(sizes, axis=1) - sizes < np.where(so_far > 1, 1, at_least)
    return np.where(below_minimum | (ratios <= ratio), list_ids, -1), ratios
