"""Set similarity matching between two bounded batches, using pairwise overlap matrices."""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from starcast.llm.kernels.ragged import Ragged

# Approximate number of matrix product entries computed in the time it takes to enumerate one pair.
_PRODUCT_SPEED = 256
# Maximum number of array elements held in memory per step.
_WORKING_NUMBERS = 1 << 21


def find_linked_components(
    left: pa.Table, right: pa.Table, threshold: Fraction
) -> np.ndarray:
    """Return a minimal list of component edges connecting all matching sets in the two tables.

    A pair is verified only if its prefix overlap is at least the smaller of its ``matches`` values.
    """
    prefix_overlaps = count_overlaps(_prefixes(left), _prefixes(right))
    candidates = prefix_overlaps >= np.minimum.outer(
        *_get_column_pair("matches", left, right)
    )
    candidates &= np.not_equal.outer(*_get_column_pair("component", left, right))
    row_mask = candidates.any(axis=1)
    column_mask = candidates.any(axis=0)
    left = left.filter(row_mask)
    right = right.filter(column_mask)

    numerator, denominator = threshold.as_integer_ratio()
    overlaps = count_overlaps(
        Ragged.of_lists(left["shared"]), Ragged.of_lists(right["shared"])
    )
    meets_threshold = (numerator + denominator) * overlaps >= numerator * np.add.outer(
        *_get_column_pair("n_shingles", left, right)
    )
    return _build_spanning_edges(
        candidates[np.ix_(row_mask, column_mask)] & meets_threshold,
        *_get_column_pair("component", left, right)
    )


def count_overlaps(left: Ragged, right: Ragged) -> np.ndarray:
    """Return the intersection size for every pair of left and right sets.

    Values that are frequent on both sides are counted by matrix multiplication, and the rest by
    enumerating pairs.
    """
    shape = len(left.lengths()), len(right.lengths())
    counts = np.zeros(shape, np.int64)
    common = np.intersect1d(left.values, right.values)
    (rows, left_value_ids), (columns, right_value_ids) = _build_postings(
        left, common
    ), _build_postings(right, common)
    offsets = np.searchsorted(right_value_ids, np.arange(len(common) + 1))
    right_counts = np.diff(offsets)
    is_frequent = (
        np.bincount(left_value_ids, minlength=len(common))
        * right_counts
        * _PRODUCT_SPEED
        > counts.size
    )

    frequent_ids = np.flatnonzero(is_frequent)
    chunk_size = _WORKING_NUMBERS // max(*shape, 1)
    for chunk in np.split(
        frequent_ids, range(chunk_size, len(frequent_ids), chunk_size)
    ):
        product = (
            _to_dense_matrix(rows, left_value_ids, shape[0], chunk)
            @ _to_dense_matrix(columns, right_value_ids, shape[1], chunk).T
        )
        counts += product.astype(np.int64)

    rare_postings = np.flatnonzero(~is_frequent[left_value_ids])
    chunk_ids = (
        np.cumsum(right_counts[left_value_ids[rare_postings]]) // _WORKING_NUMBERS
    )
    for chunk in np.split(rare_postings, np.flatnonzero(np.diff(chunk_ids)) + 1):
        lengths = right_counts[left_value_ids[chunk]]
        positions = np.arange(lengths.sum()) + np.repeat(
            offsets[left_value_ids[chunk]] - np.cumsum(lengths) + lengths, lengths
        )
        flat_indices = np.repeat(rows[chunk] * shape[1], lengths) + columns[positions]
        counts += np.bincount(flat_indices, minlength=counts.size).reshape(shape)
    return counts


def _get_column_pair(
    name: str, left: pa.Table, right: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    return left[name].to_numpy(), right[name].to_numpy()


def _prefixes(sets: pa.Table) -> Ragged:
    shared = Ragged.of_lists(sets["shared"])
    prefix_ends = np.repeat(
        shared.offsets[:-1] + sets["n_prefix"].to_numpy(), shared.lengths()
    )
    return shared.where(np.arange(len(prefix_ends)) < prefix_ends)


def _build_postings(
    sets: Ragged, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the set row and value id of each occurrence of a vocabulary value, sorted by value id.

    A value id is an index into ``vocabulary``, which must be sorted in ascending order.
    """
    order = np.argsort(sets.values)
    values = sets.values[order]
    rows = np.repeat(np.arange(len(sets.lengths())), sets.lengths())
    value_ids = np.searchsorted(vocabulary, values)
    in_vocabulary = value_ids < np.searchsorted(vocabulary, values, "right")
    return rows[order[in_vocabulary]], value_ids[in_vocabulary]


def _to_dense_matrix(
    rows: np.ndarray, value_ids: np.ndarray, n_rows: int, selected_ids: np.ndarray
) -> np.ndarray:
    matrix = np.zeros((n_rows, len(selected_ids)), np.float32)
    is_selected = np.isin(value_ids, selected_ids)
    matrix[rows[is_selected], np.searchsorted(selected_ids, value_ids[is_selected])] = 1
    return matrix


def _build_spanning_edges(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return an edge from each non-root component to its root, the smallest id connected to it."""
    components, inverse = np.unique(np.append(left, right), return_inverse=True)
    roots = components.copy()
    for row in np.flatnonzero(adjacency.any(axis=1)):
        roots_to_merge = np.append(
            roots[inverse[len(left) :][adjacency[row]]], roots[inverse[row]]
        )
        roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return np.column_stack([components, roots])[components != roots]
