"""Parse the pieces, scores and normaliser settings from a SentencePiece ``.model`` file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

# Protobuf field numbers for the model, piece, trainer spec and normaliser spec messages.
_PIECE = 1
_TRAINER_SPEC = 2
_NORMALISER_SPEC = 3
_DENORMALISER_SPEC = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_TRIM_SPACES = 4
_ESCAPE_SPACES = 5
# Model type enum values.
_UNIGRAM, _BPE = 1, 2


class PieceKind(IntEnum):
    """Piece types, matching the enum values in the model file."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry. Its token id is its index in the vocabulary."""

    text: str
    score: float
    kind: PieceKind


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model with byte fallback. Its compiled ``character_map`` may be empty."""

    pieces: list[Piece]
    merges_pairs: bool
    character_map: bytes
    adds_leading_space: bool
    trims_spaces: bool

    @classmethod
    def parse(cls, model_bytes: bytes) -> "PieceModel":
        """Parse a model, raising ``ValueError`` if its encoding cannot be reproduced exactly."""
        fields = list(_fields(model_bytes))
        pieces = [
            _parse_piece(dict(_fields(value)))
            for field_number, value in fields
            if field_number == _PIECE
        ]
        trainer, normaliser, denormaliser = (
            dict(
                _fields(
                    b"".join(
                        value for field_number, value in fields if field_number == spec
                    )
                )
            )
            for spec in (_TRAINER_SPEC, _NORMALISER_SPEC, _DENORMALISER_SPEC)
        )
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        unsupported = {
            "a type other than unigram or BPE": model_type not in (_UNIGRAM, _BPE),
            "no byte fallback": not trainer.get(_BYTE_FALLBACK),
            "spaces as suffixes": trainer.get(_SPACE_AS_SUFFIX),
            "unescaped spaces": not normaliser.get(_ESCAPE_SPACES, True),
            "rules that rewrite decoded text": denormaliser.get(_CHARACTER_MAP),
            "user-defined or unused pieces": any(
                piece.kind in (PieceKind.USER_DEFINED, PieceKind.UNUSED)
                for piece in pieces
            ),
        }
        if problems := [
            problem for problem, is_present in unsupported.items() if is_present
        ]:
            raise ValueError(
                f"cannot compile a SentencePiece model with {', '.join(problems)}"
            )
        flags = (
            bool(normaliser.get(flag, True)) for flag in (_DUMMY_PREFIX, _TRIM_SPACES)
        )
        return cls(
            pieces, model_type == _BPE, normaliser.get(_CHARACTER_MAP, b""), *flags
        )


def _parse_piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(
        fields[_TEXT].decode(), score, PieceKind(fields.get(_KIND, PieceKind.NORMAL))
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            fixed_size = {1: 8, 5: 4}.get(wire_type)
            size, offset = (
                (fixed_size, offset) if fixed_size else _read_varint(message, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value |= (message[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
    return value | message[offset] << shift, offset + 1
