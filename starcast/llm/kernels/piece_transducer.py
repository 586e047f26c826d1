"""A SentencePiece model as a weighted finite-state transducer from characters to token ids.

It is the composition of three automata over the tropical semiring:

1. The normaliser, a sequential transducer. It applies the model's character map, trims spaces, adds
   the leading space, and maps a space and the space marker to the same input label.
2. The lexicon: a loop with one path per piece, weighted by its negated score, and one byte-fallback
   path per other character, which emits that character's bytes at a high weight.
3. For a BPE model, an acceptor of the adjacent piece pairs that its merges can produce. BPE scores
   are only ranks, so without this the shortest path would not match the model's encoding.

The composition with an input is expanded lazily, and arcs are relaxed in position order. All paths
converge wherever no piece spans two adjacent bytes, so the fragments between those boundaries are
encoded independently and cached.
"""

import re
from collections.abc import Iterable, Iterator
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcast.llm.kernels.character_map import CharacterMap
from starcast.llm.kernels.fragments import FragmentCache
from starcast.llm.kernels.piece_model import PieceKind, Piece, PieceModel
from starcast.llm.kernels.ragged import Ragged
from starcast.llm.kernels.vocabulary import START, Matcher, MemoDict, MergeOrder

# SentencePiece's space marker, and the decoded text and weight penalty of an unknown piece.
_SPACE_MARK = "▁"
_UNKNOWN_TEXT = " ⁇ "
_UNKNOWN_PENALTY = 10.0
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)


class PieceTransducer:
    """Encodes text by shortest-path search and decodes ids by inverting the mapping."""

    def __init__(self, file_content: bytes) -> None:
        self._model = model = PieceModel.parse(file_content)
        self._character_map = (
            CharacterMap(model.character_map) if model.character_map else None
        )
        surfaces = [_get_surface_form(piece) for piece in model.pieces]
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._starts_word = np.array(
            [piece.text[0] == _SPACE_MARK for piece in model.pieces]
        )
        self._unknown_id = [piece.kind for piece in model.pieces].index(
            PieceKind.UNKNOWN
        )

        self._outputs = {}
        self._weights = {}
        self._byte_outputs = {}
        for piece_id, (piece, surface) in enumerate(zip(model.pieces, surfaces)):
            if piece.kind == PieceKind.BYTE:
                self._byte_outputs[surface[0]] = piece_id.to_bytes(4, "little")
            elif piece.kind == PieceKind.NORMAL:
                self._outputs[surface.decode()] = piece_id.to_bytes(4, "little")
                self._weights[surface.decode()] = -piece.score
        self._fallback_weight = max(self._weights.values()) + _UNKNOWN_PENALTY

        merges = MergeOrder(
            list, lambda left, right: self._weights.get(left + right, inf)
        )
        allow_all = MemoDict(lambda previous: True)
        self._may_follow = (
            merges.may_follow if model.merges_pairs else MemoDict(lambda _: allow_all)
        )
        self._lexicon = Matcher(self._weights, self._arcs)
        self._unspanned = _find_splittable_byte_pairs(self._weights)
        self._cache = FragmentCache(self._shortest_paths)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        content = Ragged.of_bytes(self._normalise(texts))
        split_mask = np.ones(len(content.values), bool)
        split_mask[1:] = self._unspanned[
            content.values[:-1].astype(np.uint16) << 8 | content.values[1:]
        ]
        return self._cache.apply(content, split_mask).view("<i4").to_lists()

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to text. Out-of-vocabulary ids map to the unknown piece."""
        raw_ids = Ragged.of_lists(id_lists)
        in_vocab = (raw_ids.values >= 0) & (raw_ids.values < len(self._surfaces))
        ids = np.where(in_vocab, raw_ids.values, self._unknown_id)
        content, offsets = Ragged.of_bytes(self._surfaces.take(ids))
        first_nonempty = (
            np.searchsorted(offsets, offsets[raw_ids.offsets[:-1]], side="right") - 1
        )
        starts_word = np.append(self._starts_word[ids], False)[first_nonempty]
        # A control token decodes to nothing, but a UTF-8 sequence cannot span it.
        boundaries = np.union1d(
            raw_ids.offsets, np.flatnonzero(offsets[1:] == offsets[:-1])
        )
        runs = [
            _decode_utf8(run) for run in Ragged(content, offsets[boundaries]).rows()
        ]
        run_offsets = np.searchsorted(boundaries, raw_ids.offsets)
        texts = (
            "".join(runs[start:end]) for start, end in zip(run_offsets, run_offsets[1:])
        )
        return pa.array(list(map(self._denormalise, texts, starts_word)), pa.string())

    def _normalise(self, raw_texts: pa.Array) -> pa.Array:
        texts = (
            self._character_map.rewrite(raw_texts) if self._character_map else raw_texts
        )
        if self._model.trims_spaces:
            texts = pc.replace_substring_regex(pc.ascii_ltrim(texts, " "), " +", " ")
            texts = pc.utf8_rtrim(texts, " " + _SPACE_MARK)
        if self._model.adds_leading_space:
            # Text emptied by the character map still gets a leading space, unless trimming is on.
            is_empty = pc.equal(texts if self._model.trims_spaces else raw_texts, "")
            texts = pc.if_else(
                is_empty, texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        return pc.replace_substring(texts, _SPACE_MARK, " ")

    def _denormalise(self, text: str, starts_word: bool) -> str:
        if starts_word and self._model.trims_spaces:
            return text.lstrip(" ")
        return text[1:] if starts_word and self._model.adds_leading_space else text

    def _arcs(self, suffixes: list[str]) -> list[tuple]:
        labels = [
            suffix for suffix in suffixes if len(suffix) == 1 or suffix in self._weights
        ]
        weights = [self._weights.get(label, self._fallback_weight) for label in labels]
        return [
            (-len(label), label, weight, self._may_follow[label])
            for label, weight in zip(labels, weights)
        ]

    def _shortest_paths(self, fragments: list[str]) -> Iterator[bytes]:
        """Yield the packed token ids of each fragment using Viterbi search.

        Keeping one path per position is enough, since the pair acceptor admits only one.
        """
        for fragment in fragments:
            state = self._lexicon.start
            distances = [0.0]
            labels = [START]
            for character in fragment:
                state, min_distance = state[character], inf
                for offset, label, weight, may_follow in state.arcs:
                    if (
                        may_follow[labels[offset]]
                        and distances[offset] + weight < min_distance
                    ):
                        min_distance = distances[offset] + weight
                        best_label = label
                distances.append(min_distance)
                labels.append(best_label)

            outputs, pos = [], len(fragment)
            while label := labels[pos]:
                outputs.append(self._outputs.get(label) or self._spell_bytes(label))
                pos -= len(label)
            yield b"".join(reversed(outputs))

    def _spell_bytes(self, character: str) -> bytes:
        return b"".join(self._byte_outputs[byte] for byte in character.encode())


def _decode_utf8(content: np.ndarray) -> str:
    try:
        return str(content, "utf-8")
    except UnicodeDecodeError:
        return str(content, "utf-8", "surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


def _get_surface_form(piece: Piece) -> bytes:
    if piece.kind == PieceKind.BYTE:
        return bytes.fromhex(re.fullmatch("<0x(..)>", piece.text)[1])
    surface = {PieceKind.CONTROL: "", PieceKind.UNKNOWN: _UNKNOWN_TEXT}.get(
        piece.kind, piece.text
    )
    return surface.replace(_SPACE_MARK, " ").encode()


def _find_splittable_byte_pairs(labels: Iterable[str]) -> np.ndarray:
    """Return a flat mask of the byte pairs that never occur within a piece or a character."""
    splittable = np.ones((256, 256), bool)
    splittable[:, 0x80:0xC0] = False
    for pair in {
        pair for label in map(str.encode, labels) for pair in zip(label, label[1:])
    }:
        splittable[pair] = False
    return splittable.ravel()
