"""Pack many hashed keys into one row, since shuffling a row costs several times as much as a key.

The 64-bit key space is range-partitioned into equal-width shards. A parcel is a binary value
containing either the keys of one shard in ascending order or one integer per key.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from starcast.llm.kernels.ragged import Ragged


def partition_by_shard(keys: np.ndarray, n_shards: int) -> tuple[np.ndarray, Ragged]:
    """Partition sorted keys by shard, returning the non-empty shards' ids and their keys."""
    shard_ids = get_shard_ids(keys, n_shards)
    starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    return shard_ids[starts], Ragged(keys, np.append(starts, len(keys)))


def get_shard_ids(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard id of each key."""
    return ((keys >> 32) * np.uint64(n_shards) >> 32).astype(np.int64)


def truncate_keys(keys: np.ndarray, n_bits: int) -> np.ndarray:
    """Keep the leading ``n_bits`` of each key, rounded up to whole bytes.

    The remaining bytes are zeroed, so they take no space in a parcel.
    """
    dropped_bits = max(64 - n_bits, 0) // 8 * 8
    return keys >> dropped_bits << dropped_bits


def pack_numbers(values: np.ndarray) -> bytes:
    """Encode unsigned integers as byte planes, omitting planes that are all zero."""
    values = np.ascontiguousarray(values, "<u8")
    plane_mask = np.bitwise_or.reduce(values, keepdims=True).view(np.uint8) != 0
    plane_mask[0] |= not plane_mask.any()
    return (
        np.packbits(plane_mask).tobytes()
        + values.view(np.uint8).reshape(-1, 8).T[plane_mask].tobytes()
    )


def unpack_numbers(parcel: bytes) -> np.ndarray:
    """Decode a parcel written by :func:`pack_numbers`."""
    buffer = np.frombuffer(parcel, np.uint8)
    plane_indices = np.flatnonzero(np.unpackbits(buffer[:1]))
    planes = buffer[1:].reshape(len(plane_indices), -1)
    value_bytes = np.zeros((planes.shape[1], 8), np.uint8)
    value_bytes.T[plane_indices] = planes
    return value_bytes.view("<u8").ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    """Delta-encode ascending keys, since the deltas need fewer bytes than the keys."""
    return (
        keys[:1].astype("<u8").tobytes() + pack_numbers(np.diff(keys))
        if len(keys)
        else b""
    )


def unpack_keys(parcel: bytes) -> np.ndarray:
    """Decode a parcel written by :func:`pack_keys`."""
    first_key = np.frombuffer(parcel[:8], "<u8")
    return (
        np.cumsum(np.append(first_key, unpack_numbers(parcel[8:])))
        if parcel
        else first_key
    )


def keys_in(parcels: pa.ChunkedArray) -> Ragged:
    """Decode a column of key parcels into a ragged array with one row per parcel."""
    return _stack_rows(map(unpack_keys, parcels.to_pylist()))


def numbers_in(parcels: pa.ChunkedArray) -> np.ndarray:
    """Decode a column of integer parcels into one flat array."""
    return _stack_rows(map(unpack_numbers, parcels.to_pylist())).values.astype(np.int64)


def pack_numbers_by_row(keys: Ragged, values: np.ndarray) -> list[bytes]:
    """Pack ``values`` into one parcel per row of ``keys``."""
    return [pack_numbers(row) for row in Ragged(values, keys.offsets).rows()]


def sum_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, their summed counts, and each input key's index among them."""
    distinct_keys, inverse = np.unique(keys, return_inverse=True)
    return distinct_keys, np.bincount(inverse, counts).astype(np.int64), inverse


def _stack_rows(rows: Iterable[np.ndarray]) -> Ragged:
    rows = list(rows)
    values = np.concatenate([np.empty(0, np.uint64), *rows])
    return Ragged.of_lengths(values, [len(row) for row in rows])
