"""A log-frequency Bloom filter (Talbot and Osborne, "Smoothed Bloom Filter Language Models", 2007).

Each count is quantised to a level on a logarithmic scale and stored in unary: a key at level ``n``
inserts the events ``(key, 1)`` to ``(key, n)``. A lookup probes them in order until the first miss.
Levels are never underestimated, and the probability of overestimating by ``d`` is the
false-positive rate to the power ``d``. All bits of an event are in the same 64-bit word, so each
probe takes one memory access.
"""

import numpy as np

from starcast.llm.kernels.parcels import get_shard_ids
from starcast.llm.kernels.ragged import Ragged
from starcast.llm.kernels.words import mix_hashes

LEVEL_RATIO = 1.5
BITS_SET_PER_EVENT = 5

# Probing uses about a dozen temporary arrays, which fit in the CPU cache at this batch size.
_KEY_BATCH_SIZE = 1 << 15

# The minimum count per level (from level 1) and the representative count per level (from level 0).
_LEVEL_LOWER_BOUNDS = np.unique(np.ceil(LEVEL_RATIO ** np.arange(100)))
_LEVEL_MIDPOINTS = np.concatenate(
    [
        [0],
        np.sqrt(_LEVEL_LOWER_BOUNDS[:-1] * (_LEVEL_LOWER_BOUNDS[1:] - 1)),
        _LEVEL_LOWER_BOUNDS[-1:],
    ]
)
_LEVEL_SALTS = mix_hashes(np.arange(1, len(_LEVEL_LOWER_BOUNDS) + 1, dtype=np.uint64))


def quantise(counts: np.ndarray) -> np.ndarray:
    """Map counts to log-scale levels. Counts up to 3 each have their own level."""
    return np.searchsorted(_LEVEL_LOWER_BOUNDS, counts, side="right")


def dequantise(levels: np.ndarray) -> np.ndarray:
    """Return the geometric midpoint of each level's count range."""
    return _LEVEL_MIDPOINTS[levels]


def build_filter(
    keys: np.ndarray, counts: np.ndarray, bits_per_event: int
) -> np.ndarray:
    """Build a filter sized for the given key counts and return it as an array of 64-bit words."""
    levels = quantise(counts)
    words = np.zeros(int(levels.sum()) * bits_per_event // 64 + 1, "<u8")
    for level, salt in enumerate(_LEVEL_SALTS[: levels.max(initial=0)]):
        keys = keys[levels > level]
        levels = levels[levels > level]
        np.bitwise_or.at(words, *_locate_bits(keys ^ salt, len(words)))
    return words


def read_levels(filters: Ragged, keys: np.ndarray) -> np.ndarray:
    """Look up each key's level, given one filter per equal-width shard of the key space."""
    batches = np.array_split(keys, len(keys) // _KEY_BATCH_SIZE + 1)
    return np.concatenate([_probe(filters, batch) for batch in batches])


def _probe(filters: Ragged, keys: np.ndarray) -> np.ndarray:
    shard_ids = get_shard_ids(keys, len(filters.offsets) - 1)
    starts = filters.offsets[shard_ids]
    sizes = filters.lengths()[shard_ids]
    levels = np.zeros(len(keys), np.int8)
    active = np.arange(len(keys))
    for salt in _LEVEL_SALTS:
        word_indices, masks = _locate_bits(keys[active] ^ salt, sizes[active])
        active = active[filters.values[starts[active] + word_indices] & masks == masks]
        if not len(active):
            break
        levels[active] += 1
    return levels


def _locate_bits(
    events: np.ndarray, n_words: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bitmask for each event."""
    hashes = mix_hashes(events)
    masks = np.zeros(len(events), np.uint64)
    for i in range(BITS_SET_PER_EVENT):
        masks |= np.uint64(1) << (hashes >> 6 * i & 63)
    return (hashes >> 32).astype(np.int64) * n_words >> 32, masks
