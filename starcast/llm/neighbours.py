"""Approximate cosine nearest-neighbour search over balanced posting lists (Chen et al., 2021).

Centroids come from balanced clustering and are searched through in-memory graphs. Vectors near a
cluster boundary are replicated to several posting lists. A query probes the lists whose centroid
distance is within a given ratio of the nearest centroid's. The replication and probe thresholds are
tuned jointly against brute-force results to minimize comparisons at the target recall.

Input rows have a ``vec_id`` and an ``embedding``. A row is ignored if its id is null, or if its
vector is null, all zeros, or contains a null or non-finite value. Only vectors of the same dimension
are compared. Rows with the same id are deduplicated, keeping the highest score.
"""

import logging
import uuid
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from starcast.llm.blocks import in_cells
from starcast.llm.kernels.centroids import CentroidGraph, as_matrix, find_top_k
from starcast.llm.posting_lists import IndexSettings, ListTree
from starcast.llm.steps import store
from starcast.llm.workers import Columns, map_batches
from starcast.operators.joins import Lookup, join_lookups
from starcast.operators.ordering import keep_first, top_per_group
from starcast.session import small_table
from starcast.sources.table import Output

_log = logging.getLogger(__name__)

_MIN_BEAM_WIDTH = 64
_TRIAL_QUERIES = 512
_HITS_SCHEMA = "digest binary, vec_id bigint, score double"
_SAVED_INDEX_SCHEMA = (
    "level int, graph binary, width int, closure double, ratio double, recall double, "
    "comparisons double, neighbours int, cell_rows int, levels int"
)


@dataclass(frozen=True)
class PruningParams:
    """Tuned beam width and distance ratios for replication (``closure``) and probing (``ratio``).

    ``recall`` and ``comparisons`` per query are measured on the trial queries.
    """

    width: int
    closure: float
    ratio: float
    recall: float
    comparisons: float


@dataclass(frozen=True)
class VectorIndex:
    """An inverted index: one posting per valid vector and assigned ``list``, plus a routing tree."""

    postings: DataFrame
    tree: ListTree
    pruning: PruningParams
    neighbours: int

    @classmethod
    def build(
        cls, vectors: DataFrame, k: int, settings: IndexSettings = IndexSettings()
    ) -> "VectorIndex":
        """Build an index over all valid vectors, tuned for top-``k`` search."""
        tree, postings = ListTree.grow(_filter_valid_vectors(vectors), settings)
        pruning = _tune_pruning(tree, postings, k, settings)
        _log.info(
            "indexed vectors in %d levels of lists; %s", len(tree.lower) + 1, pruning
        )
        return cls(postings.where(F.col("ratio") <= pruning.closure), tree, pruning, k)

    def save(self, output: Output) -> None:
        """Write ``postings`` and ``centroid_graphs`` with a shared label to detect partial saves."""
        tree, label = self.tree, uuid.uuid4().hex
        settings = (
            *astuple(self.pruning),
            self.neighbours,
            tree.cell_rows,
            len(tree.lower),
        )
        root_df = small_table(
            output.spark,
            [(0, tree.top.value.to_bytes(), *settings)],
            _SAVED_INDEX_SCHEMA,
        )
        level_dfs = (
            df.withColumn("level", F.lit(level))
            for level, df in enumerate(tree.lower, 1)
        )
        graphs = reduce(lambda acc, df: acc.unionByName(df, True), level_dfs, root_df)
        output.table("postings").replace(self.postings, label)
        output.table("centroid_graphs").replace(graphs, label)

    @classmethod
    def load(cls, output: Output) -> "VectorIndex":
        """Load a saved index. Postings and lower-level graphs are read lazily from storage."""
        postings_table = output.table("postings")
        graphs_table = output.table("centroid_graphs")
        if postings_table.label() != graphs_table.label():
            raise ValueError(f"the index in {output.path} was only half saved")
        graphs = graphs_table.read()
        root_row = graphs.where("level = 0").drop("level", "list").first()
        graph_bytes, *pruning, k, cell_rows, n_levels = root_row
        root_graph = output.spark.sparkContext.broadcast(
            CentroidGraph.from_bytes(graph_bytes)
        )
        level_dfs = (
            graphs.where(f"level = {i + 1}").select("list", "graph")
            for i in range(n_levels)
        )
        tree = ListTree(root_graph, tuple(level_dfs), cell_rows)
        return cls(postings_table.read(), tree, PruningParams(*pruning), k)

    def probes(self, queries: DataFrame) -> DataFrame:
        """Return one row per query and ``list`` to probe. Query vectors must be valid."""
        # Request one extra neighbour, since a query may match itself.
        return self.tree.probe(
            queries, self.pruning.width, self.pruning.ratio, self.neighbours + 1
        )

    def search(self, queries: DataFrame) -> DataFrame:
        """Return approximate nearest neighbours as ``query_id``, ``rank``, ``vec_id``, ``score``.

        The score is the exact cosine similarity, with ties broken by the smaller id. Rows with the
        query's own id are excluded. Identical query vectors are searched only once.
        """
        valid_queries = _filter_valid_vectors(queries).withColumnRenamed(
            "vec_id", "query_id"
        )
        hashed_queries = store(
            valid_queries.withColumn(
                "digest", F.unhex(F.sha2(F.to_json("embedding"), 256))
            )
        )
        probes = self.probes(
            keep_first(hashed_queries, ["digest"], ["query_id"]).drop("query_id")
        )

        by_score = [F.desc("score"), "vec_id"]
        hits = _deduplicate_hits(self._compare(probes, self.neighbours + 1), "digest")
        top_hits = store(
            top_per_group(hits, ["digest"], by_score, self.neighbours + 1).drop("place")
        )
        matches = (
            hashed_queries.drop("embedding")
            .join(top_hits, "digest")
            .where("vec_id != query_id")
        )
        matches = _deduplicate_hits(matches, "query_id")
        ranked = top_per_group(matches, ["query_id"], by_score, self.neighbours, "rank")
        return store(ranked.select("query_id", "rank", "vec_id", "score"))

    def _compare(self, probes: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` vectors for each query in each cell.

        Each list's postings (``part``) and queries (``team``) are hashed into buckets, and a cell
        pairs one bucket of each. This spreads the full scan of a skewed list across many tasks.
        """
        row_counts = self.postings.selectExpr("list", "1 AS parts", "0 AS teams")
        row_counts = row_counts.union(probes.selectExpr("list", "0", "1"))
        bucket_counts = (
            F.ceil(F.sum(name) / self.tree.cell_rows).alias(name)
            for name in row_counts.columns[1:]
        )
        bucket_lookup = Lookup.of(
            row_counts.groupBy("list").agg(*bucket_counts).where("parts * teams > 0"),
            ["list"],
        )

        def assign_cells(
            df: DataFrame, key: str, salt_col: str, explode_col: str
        ) -> DataFrame:
            salt_expr = f"pmod(xxhash64({key}), {salt_col}s) AS {salt_col}"
            explode_expr = f"explode(sequence(0L, {explode_col}s - 1)) AS {explode_col}"
            return join_lookups(df, bucket_lookup).selectExpr(
                "list", salt_expr, explode_expr, key, "embedding"
            )

        def search_cell(cell_queries: pa.Table, cell_postings: pa.Table) -> Columns:
            ids, candidates = _deduplicate_vectors(cell_postings)
            query_idx, match_idx, scores = find_top_k(
                _to_embedding_matrix(cell_queries), candidates, ids, k
            )
            return {
                "digest": cell_queries["digest"].take(query_idx),
                "vec_id": ids[match_idx],
                "score": scores,
            }

        salted_queries = assign_cells(probes, "digest", "team", "part")
        salted_postings = assign_cells(self.postings, "vec_id", "part", "team")
        return in_cells(
            salted_queries,
            salted_postings,
            ["list", "part", "team"],
            search_cell,
            _HITS_SCHEMA,
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    input_type = vectors.select("embedding").schema[0].dataType
    is_float32 = (
        isinstance(input_type, ArrayType) and input_type.elementType == FloatType()
    )
    embedding = F.col("embedding").cast(
        "array<float>" if is_float32 else "array<double>"
    )
    return vectors.select(F.col("vec_id").cast("long"), embedding).where(
        "vec_id IS NOT NULL AND exists(embedding, x -> x != 0) "
        "AND forall(embedding, x -> abs(x) < double('infinity'))"
    )


def _tune_pruning(
    tree: ListTree, postings: DataFrame, k: int, settings: IndexSettings
) -> PruningParams:
    """Find the narrowest beam that reaches the target recall, then the cheapest closure and ratio."""
    spark = postings.sparkSession
    closures = settings.closures
    target_recall = settings.target_recall
    vectors = postings.where("ratio = 1").select("vec_id", "embedding")
    # Training vectors lie closer to their centroids, so sample trial queries with a different seed.
    shuffled = vectors.orderBy(
        F.xxhash64("vec_id", F.lit(settings.seed + 1)), "embedding"
    )
    trials = shuffled.limit(_TRIAL_QUERIES).toArrow()
    ground_truth = _find_exact_neighbours(vectors, trials, k)
    if not ground_truth:
        return PruningParams(_MIN_BEAM_WIDTH, min(closures), 1.0, 1.0, 0.0)

    trials_df = spark.createDataFrame(
        trials.append_column("trial", [np.arange(len(trials))])
    )
    ground_truth_df = F.broadcast(
        small_table(spark, ground_truth, "trial bigint, vec_id bigint")
    )
    neighbour_postings = postings.join(ground_truth_df, "vec_id").selectExpr(
        "trial", "vec_id", "list", "ratio AS posted"
    )
    min_ratio_exprs = [
        F.min(F.when(F.col("posted") <= closure, F.col("ratio")))
        for closure in closures
    ]
    width = _MIN_BEAM_WIDTH
    while True:
        # For each true neighbour and closure, find the minimum probe ratio that retrieves it.
        probes = tree.probe(trials_df.drop("vec_id"), width, np.inf, 0).drop(
            "embedding"
        )
        retrieved = (
            probes.join(neighbour_postings, ["trial", "list"])
            .groupBy("trial", "vec_id")
            .agg(*min_ratio_exprs)
            .collect()
        )
        required_ratios = np.full((len(ground_truth), len(closures)), np.inf)
        for row, (_, _, *ratios) in zip(required_ratios, retrieved):
            row[:] = [ratio or np.inf for ratio in ratios]
        if np.isfinite(required_ratios).all(axis=1).mean() >= (1 + target_recall) / 2:
            break
        width *= 4

    ratios = np.quantile(
        required_ratios, target_recall, axis=0, method="inverted_cdf"
    ).tolist()
    list_sizes = F.array(
        *(F.count_if(F.col("ratio") <= closure) for closure in closures)
    ).alias("sizes")
    probed_lists = probes.join(postings.groupBy("list").agg(list_sizes), "list")
    scan_sizes = (
        F.when(F.col("ratio") <= max_ratio, F.col("sizes")[i])
        for i, max_ratio in enumerate(ratios)
    )
    costs = probed_lists.agg(
        *(F.sum(size) / len(trials) for size in scan_sizes)
    ).first()
    best_idx = int(np.argmin(costs))
    recall = float((required_ratios[:, best_idx] <= ratios[best_idx]).mean())
    return PruningParams(
        width, closures[best_idx], ratios[best_idx], recall, costs[best_idx]
    )


def _find_exact_neighbours(vectors: DataFrame, trials: pa.Table, k: int) -> set[tuple]:
    """Return ground-truth ``(trial index, neighbour id)`` pairs from a brute-force scan."""
    indexed_trials = trials.append_column("trial", [np.arange(len(trials))])
    broadcast_trials = vectors.sparkSession.sparkContext.broadcast(
        dict(_group_by_dimension(indexed_trials))
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        top_by_dim, hits_by_dim = defaultdict(list), {}
        for dim, batch_rows in (
            group for batch in batches for group in _group_by_dimension(pa.table(batch))
        ):
            if (queries := broadcast_trials.value.get(dim)) is not None:
                candidates = pa.concat_tables([batch_rows, *top_by_dim[dim]])
                ids = candidates["vec_id"].to_numpy()
                query_idx, match_idx, scores = find_top_k(
                    _to_embedding_matrix(queries),
                    _to_embedding_matrix(candidates),
                    ids,
                    k + 1,
                )
                top_by_dim[dim] = [candidates.take(np.unique(match_idx))]
                not_self = ids[match_idx] != queries["vec_id"].to_numpy()[query_idx]
                hits_by_dim[dim] = (
                    queries["trial"].take(query_idx[not_self]),
                    ids[match_idx[not_self]],
                    scores[not_self],
                )
        return (
            dict(zip(("trial", "vec_id", "score"), columns))
            for columns in hits_by_dim.values()
        )

    hits = map_batches(
        vectors, scan_partition, "trial bigint, vec_id bigint, score double"
    )
    nearest = top_per_group(hits, ["trial"], [F.desc("score"), "vec_id"], k)
    return set(map(tuple, nearest.select("trial", "vec_id").collect()))


def _group_by_dimension(table: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    dims = pc.list_value_length(table["embedding"]).to_numpy()
    return ((dim, table.filter(dims == dim)) for dim in np.unique(dims).tolist())


def _deduplicate_hits(hits: DataFrame, query_col: str) -> DataFrame:
    return hits.groupBy(query_col, "vec_id").agg(F.max("score").alias("score"))


def _deduplicate_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table["vec_id"].to_numpy()
    vectors = _to_embedding_matrix(table)
    if len(np.unique(ids)) == len(ids):
        return ids, vectors
    dedup_keys = np.column_stack([ids, vectors.astype(np.float64).view(np.int64)])
    _, first_idx = np.unique(dedup_keys, axis=0, return_index=True)
    return ids[first_idx], vectors[first_idx]


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return as_matrix(table["embedding"], len(table["embedding"][0]))
