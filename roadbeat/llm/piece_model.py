"""Parse SentencePiece model files."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

SPACE_MARK = "▁"

# Constants from the public SentencePiece protobuf schema: piece types, model types and the field numbers used here.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary: pieces, scores and types, indexed by piece id."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    types: tuple[int, ...]
    merges_pairs: bool
    leading_space: bool

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a lossless unigram or BPE model: one with byte fallback, no normalization and no user-defined pieces."""
        fields = list(_fields(Path(path).read_bytes()))
        entries = [
            dict(_fields(value))
            for field_number, value in fields
            if field_number == _PIECE
        ]
        trainer, normalizer = (
            dict(
                _fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        types = tuple(entry.get(_TYPE, NORMAL) for entry in entries)
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        violations = {
            "is neither a unigram nor a BPE model": model_type not in (_UNIGRAM, _BPE),
            "has no byte fallback": types.count(BYTE) != 256,
            "has user-defined or unused pieces": not set(types)
            <= {NORMAL, UNKNOWN, CONTROL, BYTE},
            "normalizes its input": normalizer.get(_CHARACTER_MAP)
            or normalizer.get(_SQUEEZE_SPACES, True),
            "puts spaces at the end of pieces": trainer.get(_SPACE_AS_SUFFIX),
        }
        if any(violations.values()):
            raise ValueError(
                f"{path} {' and '.join(reason for reason, failed in violations.items() if failed)}."
            )
        return cls(
            pieces=tuple(entry[_TEXT].decode() for entry in entries),
            scores=tuple(
                struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
            ),
            types=types,
            merges_pairs=model_type == _BPE,
            leading_space=bool(normalizer.get(_DUMMY_PREFIX, True)),
        )

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each id: empty for control pieces, and U+FFFD for the unknown piece."""
        decoders = {
            NORMAL: lambda piece: piece.replace(SPACE_MARK, " ").encode(),
            BYTE: lambda piece: bytes([int(piece.strip("<>"), 16)]),
            UNKNOWN: lambda piece: "�".encode(),
            CONTROL: lambda piece: b"",
        }
        return [
            decoders[piece_type](piece)
            for piece, piece_type in zip(self.pieces, self.types)
        ]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a Protocol Buffers message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value, shift = 0, 0
    while message[offset] >= 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
