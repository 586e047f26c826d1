"""A sequential transducer that applies SentencePiece normalisation rules, such as NFKC.

The model file stores the rule inputs as a double-array trie over UTF-8 bytes. The layout is the
trie size, its 32-bit units, and then the null-terminated replacements. The transition from a state
on a byte is the unit at index ``state ^ byte``, provided that unit's label equals the byte.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from starcast.llm.kernels.ragged import Ragged
from starcast.llm.kernels.vocabulary import MemoDict

# Bit fields of a trie unit. A value unit stores a replacement offset instead of a transition.
_LABEL = 0xFF
_ENDS_RULE = 1 << 8
_FAR_JUMP = 1 << 9
_IS_VALUE = 1 << 31
_JUMP_SHIFT = 10


class CharacterMap:
    """Applies the longest matching rule from left to right, leaving unmatched text unchanged."""

    def __init__(self, compiled: bytes) -> None:
        trie_end = 4 + int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled[4:trie_end], "<u4").astype(np.int64)
        jump_offsets = units >> _JUMP_SHIFT << np.where(units & _FAR_JUMP, 8, 0)
        self._targets = np.arange(len(units)) ^ jump_offsets
        self._labels = units & (_IS_VALUE | _LABEL)
        self._ends_rule = (units & _ENDS_RULE) > 0
        self._output_places = trie_end + (units & ~_IS_VALUE)
        self._outputs = MemoDict(
            lambda offset: compiled[offset : compiled.index(0, offset)]
        )

    def rewrite(self, texts: pa.Array) -> pa.Array:
        """Apply the normalisation rules to each text."""
        return pa.array(map(self._rewrite, Ragged.of_bytes(texts).rows()), pa.string())

    def _rewrite(self, text: np.ndarray) -> bytes:
        parts, cursor = [], 0
        for start, end, output_offset in self._longest_rules(text):
            if start >= cursor:
                parts += text[cursor:start], self._outputs[output_offset]
                cursor = end
        return b"".join([*parts, text[cursor:]])

    def _longest_rules(self, text: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Return the start, end and replacement offset of the longest match at each character.

        The trie traversal is vectorised across all start positions.
        """
        ends, output_offsets = np.zeros((2, len(text)), np.int64)
        starts = positions = np.flatnonzero((text & 0xC0) != 0x80)
        states = np.full(len(starts), self._targets[0])
        while len(starts):
            transitions = states ^ text[positions]
            is_valid = self._labels[transitions] == text[positions]
            states = self._targets[transitions]
            positions = positions + 1
            matched = is_valid & self._ends_rule[transitions]
            ends[starts[matched]] = positions[matched]
            output_offsets[starts[matched]] = self._output_places[states[matched]]
            active = is_valid & (positions < len(text))
            starts = starts[active]
            positions = positions[active]
            states = states[active]
        match_starts = np.flatnonzero(ends)
        return zip(
            match_starts.tolist(),
            ends[match_starts].tolist(),
            output_offsets[match_starts].tolist(),
        )
