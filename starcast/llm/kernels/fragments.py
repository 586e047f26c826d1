"""Word-level text processing that caches the result for each distinct word."""

from collections.abc import Callable, Iterable
from itertools import islice

import numpy as np
import pyarrow as pa

from starcast.llm.kernels.ragged import Ragged

# Together, these limits cap the cache at about 100 MB per worker.
CACHED_FRAGMENTS = 600_000
MAX_CACHED_FRAGMENT_BYTES = 48


class FragmentCache:
    """Caches the results of ``compute``, a batch function that maps text fragments to bytes."""

    def __init__(self, compute: Callable[[list[str]], Iterable[bytes]]) -> None:
        self._compute = compute
        self._known: dict[bytes, bytes] = {}

    def apply(self, texts: Ragged, split_mask: np.ndarray) -> Ragged:
        """Split texts before each flagged byte and concatenate the fragment results per text."""
        split_mask = np.append(split_mask, True)
        split_mask[texts.offsets] = True
        boundaries = np.flatnonzero(split_mask)
        fragments = Ragged(texts.values, boundaries).to_binary().dictionary_encode()
        distinct = fragments.dictionary.to_numpy(zero_copy_only=False).tolist()
        results = pa.array(self._results(distinct), pa.large_binary()).take(
            fragments.indices
        )
        values, offsets = Ragged.of_bytes(results)
        return Ragged(values, offsets[np.searchsorted(boundaries, texts.offsets)])

    def _results(self, fragments: list[bytes]) -> list[bytes]:
        if len(self._known) > CACHED_FRAGMENTS:
            # Evict the newest entries, since common words tend to be cached early.
            self._known = dict(islice(self._known.items(), CACHED_FRAGMENTS // 2))
        results = list(map(self._known.get, fragments))
        miss_indices = [index for index, result in enumerate(results) if result is None]
        computed = self._compute([fragments[index].decode() for index in miss_indices])
        for index, result in zip(miss_indices, computed, strict=True):
            results[index] = result
            if len(fragments[index]) <= MAX_CACHED_FRAGMENT_BYTES:
                self._known[fragments[index]] = result
        return results
