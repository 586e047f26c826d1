"""Compute 64-bit hashes of words and word n-grams."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from starcast.llm.kernels.ragged import Ragged

# The two odd multipliers of the SplitMix64 finaliser.
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: each is a row of indices into a vocabulary of distinct words."""

    vocabulary: pa.Array
    texts: Ragged


def tokenize_and_hash(texts: pa.Array | pa.ChunkedArray) -> Ragged:
    """Return the word hashes of each text after lowercasing ASCII letters."""
    vocabulary, (word_indices, offsets) = split_words(pc.ascii_lower(texts))
    return Ragged(hash_words(vocabulary)[word_indices], offsets)


def split_words(texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    content, offsets = Ragged.of_bytes(texts)
    non_space = (content != 0x20) & ((content < 0x09) | (content > 0x0D))
    continues_word = np.zeros(len(content) + 1, bool)
    continues_word[1:-1] = non_space[:-1] & non_space[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(non_space & ~continues_word[:-1])
    ends = np.flatnonzero(non_space & ~continues_word[1:]) + 1

    words = (
        Ragged.of_lengths(content[non_space], ends - starts)
        .to_binary()
        .dictionary_encode()
    )
    word_indices = Ragged(words.indices.to_numpy(), np.searchsorted(starts, offsets))
    return TokenizedTexts(words.dictionary, word_indices)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each word."""
    values = words.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64, len(words))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer in which every output bit depends on every input bit."""
    mixed = hashes.copy()
    for multiplier in _MULTIPLIERS:
        mixed ^= mixed >> 30
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def extend(ngram_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Return the hash of each n-gram with one word appended."""
    return (ngram_hashes ^ (ngram_hashes >> 32)) * _MULTIPLIERS[0] + word_hashes


def build_shingle_sets(words: Ragged, shingle_size: int) -> Ragged:
    """Return the sorted, deduplicated shingle hashes of each row.

    A non-empty row with fewer than ``shingle_size`` words forms a single shingle.
    """
    lengths = words.lengths()
    starts = words.offsets[:-1]
    hashes = words.values.copy()
    for shift in range(1, min(shingle_size, len(hashes))):
        short_row_starts = starts[(lengths > 0) & (lengths <= shift)]
        short_row_hashes = hashes[short_row_starts]
        hashes[:-shift] = extend(hashes[:-shift], words.values[shift:])
        hashes[short_row_starts] = short_row_hashes

    counts = np.maximum(lengths - shingle_size + 1, lengths > 0)
    in_bounds = np.arange(len(hashes)) < np.repeat(starts + counts, lengths)
    shingles = Ragged.of_lengths(hashes[in_bounds], counts)
    for row in shingles.rows():
        row.sort()
    is_first = np.ones(len(shingles.values) + 1, bool)
    is_first[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_first[shingles.offsets] = True
    return shingles.where(is_first[:-1])
