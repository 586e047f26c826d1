"""Balanced spherical clustering, graph-based centroid search and exact cosine similarity."""

import io
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from numpy.linalg import norm

from starcast.llm.kernels.ragged import Ragged

GRAPH_DEGREE = 16
ENTRY_POINTS = 16
SPLIT_PASSES = 8
POINTS_PER_CENTROID = 16
# Maximum number of array elements held in memory per search step.
_WORKING_NUMBERS = 1 << 21


def as_matrix(embeddings: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert a column of equal-length vectors to a matrix with one row per vector."""
    return Ragged.of_lists(embeddings).values.reshape(len(embeddings), dimensions)


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length in double precision. Zero rows stay zero."""
    vectors = _rescale_rows(vectors)
    return vectors / np.maximum(norm(vectors, axis=-1, keepdims=True), 1e-300)


def fit_balanced_centroids(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit centroids of equal-sized clusters by recursive 2-means splits at a fixed quantile."""
    if n_clusters == 1:
        return l2_normalise(points.mean(axis=0, keepdims=True)).astype(np.float32)
    split_index = len(points) * (n_clusters // 2) // n_clusters
    low, high = points[rng.choice(len(points), 2, replace=False), None]
    for _ in range(SPLIT_PASSES):
        direction = (
            l2_normalise(high.mean(axis=0)) - l2_normalise(low.mean(axis=0))
        ).astype(np.float32)
        low, high = np.split(
            points[np.argpartition(points @ direction, split_index)], [split_index]
        )
    halves = (low, n_clusters // 2), (high, n_clusters - n_clusters // 2)
    return np.concatenate([fit_balanced_centroids(*half, rng) for half in halves])


@dataclass(frozen=True)
class CentroidGraph:
    """A nearest-neighbour graph over unit-length centroids.

    Each centroid also links to the next by index, which keeps the graph connected. ``sizes`` counts
    the distinct sample vectors assigned to each centroid.
    """

    centroids: np.ndarray
    links: np.ndarray
    sizes: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_clusters: int, seed: int) -> "CentroidGraph":
        """Fit a graph of ``n_clusters`` balanced clusters, or fewer if the sample is too small."""
        if not len(sample):
            return cls.of(np.zeros((1, sample.shape[1]), np.float32))
        points = np.unique(l2_normalise(sample).astype(np.float32), axis=0)
        n_clusters = max(min(n_clusters, len(points) // POINTS_PER_CENTROID), 1)
        graph = cls.of(
            fit_balanced_centroids(points, n_clusters, np.random.default_rng(seed))
        )
        subsample = points[
            :: max(len(points) // (2 * POINTS_PER_CENTROID * n_clusters), 1)
        ]
        nearest = graph.search(subsample, GRAPH_DEGREE)[0][:, 0]
        return replace(graph, sizes=np.bincount(nearest, minlength=n_clusters))

    @classmethod
    def of(cls, centroids: np.ndarray) -> "CentroidGraph":
        """Build the neighbour graph for the given centroids."""
        n_centroids, links = len(centroids), []
        degree = min(GRAPH_DEGREE, n_centroids)
        for indices in _chunk_rows(np.arange(n_centroids), n_centroids):
            similarities = centroids[indices] @ centroids.T
            similarities[np.arange(len(indices)), indices] = -np.inf
            similarities[np.arange(len(indices)), (indices + 1) % n_centroids] = np.inf
            links.append(
                np.argpartition(-similarities, degree - 1, axis=1)[:, :degree].copy()
            )
        return cls(centroids, np.concatenate(links), np.zeros(n_centroids, np.int64))

    def to_bytes(self) -> bytes:
        """Serialise the graph as a NumPy ``.npz`` archive."""
        archive = io.BytesIO()
        np.savez(archive, **asdict(self))
        return archive.getvalue()

    @classmethod
    def from_bytes(cls, archive: bytes) -> "CentroidGraph":
        """Deserialise a graph written by :meth:`to_bytes`."""
        return cls(**np.load(io.BytesIO(archive)))

    def search(
        self, vectors: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find up to ``beam_width`` approximate nearest centroids for each vector.

        Returns their ids and distances, nearest first.
        """
        n_centroids, dimensions = self.centroids.shape
        chunks = _chunk_rows(
            l2_normalise(vectors).astype(np.float32),
            n_centroids + GRAPH_DEGREE * dimensions,
        )
        centroid_ids, distances = zip(
            *(
                self._beam_search(chunk, min(beam_width, n_centroids))
                for chunk in chunks
            )
        )
        return np.concatenate(centroid_ids), np.concatenate(distances)

    def assign(
        self, vectors: np.ndarray, replicas: int, closure: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign each vector to up to ``replicas`` inverted lists.

        Returns the list ids, nearest first and padded with -1, and each centroid's distance as a
        ratio to the nearest.

        An additional centroid must be within ``closure`` times the distance of the nearest. It is
        skipped if it is closer to an already assigned centroid than to the vector, since a query
        would tend to probe both lists anyway.
        """
        candidates, distances = self.search(vectors, max(GRAPH_DEGREE, 4 * replicas))
        assigned = np.repeat(candidates[:, :1], replicas, axis=1)
        n_assigned = np.ones(len(candidates), int)
        ratios = np.ones(assigned.shape)
        for candidate, distance in zip(candidates.T[1:], distances.T[1:]):
            rows = np.flatnonzero(
                (n_assigned < replicas) & (distance <= closure * distances[:, 0])
            )
            centroid_distances = self._distances(
                self.centroids[candidate[rows]], assigned[rows]
            )
            rows = rows[(centroid_distances >= distance[rows, None]).all(axis=1)]
            assigned[rows, n_assigned[rows]] = candidate[rows]
            ratios[rows, n_assigned[rows]] = distance[rows] / distances[rows, 0]
            n_assigned[rows] += 1
        return np.where(np.arange(replicas) < n_assigned[:, None], assigned, -1), ratios

    def _beam_search(
        self, points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand the nearest unexpanded centroid in each point's beam until none remain."""
        n_centroids = len(self.centroids)
        rows = np.arange(len(points))
        beam = np.zeros((len(points), beam_width), np.int64)
        distances = np.full(beam.shape, np.inf, np.float32)
        unexpanded = np.zeros(beam.shape, bool)
        visited = np.zeros((len(points), n_centroids), bool)
        entry_points = np.unique(
            np.linspace(0, n_centroids - 1, ENTRY_POINTS).astype(np.int64)
        )
        candidates = np.tile(entry_points, (len(points), 1))
        while len(rows):
            is_new = ~visited[rows[:, None], candidates]
            visited[rows[:, None], candidates] = True
            new_distances = np.where(
                is_new, self._distances(points[rows], candidates), np.inf
            )
            best = np.argsort(
                np.hstack([distances[rows], new_distances]), kind="stable"
            )[:, :beam_width]
            for current, new in (
                (beam, candidates),
                (distances, new_distances),
                (unexpanded, is_new),
            ):
                current[rows] = np.take_along_axis(
                    np.hstack([current[rows], new]), best, axis=1
                )
            rows = rows[unexpanded[rows].any(axis=1)]
            positions = unexpanded[rows].argmax(axis=1)
            unexpanded[rows, positions] = False
            candidates = self.links[beam[rows, positions]]
        return beam, distances

    def _distances(self, points: np.ndarray, centroid_ids: np.ndarray) -> np.ndarray:
        """Return Euclidean distances, clamped above rounding error so their ratios are defined."""
        cosines = (self.centroids[centroid_ids] @ points[:, :, None])[:, :, 0]
        return np.sqrt(np.maximum(2 - 2 * cosines, 1e-6))


def find_top_k(
    queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query rows, vector rows and cosine similarities for each query's top ``k`` vectors.

    Matrix multiplication can score identical vectors slightly differently, so it is only used to
    select candidates. These are rescored pairwise, with ties broken by the smaller id.
    """
    queries, vectors, results = _rescale_rows(queries), _rescale_rows(vectors), []
    unit_vectors = l2_normalise(vectors)
    kth = max(len(vectors) - k, 0)
    for indices in _chunk_rows(np.arange(len(queries)), len(vectors)):
        approx_scores = l2_normalise(queries[indices]) @ unit_vectors.T
        candidates = np.argwhere(
            approx_scores >= np.partition(approx_scores, kth, axis=1)[:, [kth]] - 1e-12
        )
        candidates[:, 0] += indices[0]
        chunks = _chunk_rows(candidates, vectors.shape[1])
        scores = np.concatenate(
            [
                _cosine_similarity(queries[pairs[:, 0]], vectors[pairs[:, 1]])
                for pairs in chunks
            ]
        )
        order = np.lexsort((ids[candidates[:, 1]], -scores, candidates[:, 0]))
        query_rows, vector_rows = candidates[order].T
        in_top_k = (
            np.arange(len(query_rows)) - np.searchsorted(query_rows, query_rows) < k
        )
        results.append(
            (query_rows[in_top_k], vector_rows[in_top_k], scores[order][in_top_k])
        )
    return tuple(map(np.concatenate, zip(*results)))


def _cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * right).sum(axis=1) / (norm(left, axis=1) * norm(right, axis=1))


def _rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is exact, so that squaring cannot overflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponents)


def _chunk_rows(rows: np.ndarray, elements_per_row: int) -> list[np.ndarray]:
    chunk_size = max(_WORKING_NUMBERS // elements_per_row, 1)
    return [
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    ]
