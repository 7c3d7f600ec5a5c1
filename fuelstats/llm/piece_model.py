"""Parse a SentencePiece model protobuf and convert it to a ``tokenizers`` tokenizer."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

SPACE_MARKER = "▁"

# Enum values from the model protobuf: piece types and model types.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNIGRAM, BPE = 1, 2

# This score stops ``tokenizers`` from matching the names of control and byte pieces in input text.
_EXCLUDED_PIECE_SCORE = -1e6


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary (indexed by token id) and normalisation settings of a unigram or BPE model."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    algorithm: int
    byte_fallback: bool
    unknown_text: bytes
    character_map: bytes
    adds_space: bool
    squeezes_spaces: bool

    @classmethod
    def parse(cls, serialized: bytes) -> Self:
        """Parse a model, raising ``ValueError`` if it uses an unsupported feature."""
        fields = list(_fields(serialized))
        entries = [
            dict(_fields(value)) for field_number, value in fields if field_number == 1
        ]
        trainer_spec, normalizer_spec = (
            dict(
                _fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (2, 3)
        )
        model = cls(
            pieces=[entry[1].decode() for entry in entries],
            scores=[
                struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries
            ],
            kinds=[entry.get(3, NORMAL) for entry in entries],
            algorithm=trainer_spec.get(3, UNIGRAM),
            byte_fallback=bool(trainer_spec.get(35)),
            unknown_text=trainer_spec.get(44, " ⁇ ".encode()),
            character_map=normalizer_spec.get(2, b""),
            adds_space=bool(normalizer_spec.get(3, True)),
            squeezes_spaces=bool(normalizer_spec.get(4, True)),
        )
        marks_word_starts = normalizer_spec.get(5, True) and not trainer_spec.get(24)
        if model.algorithm not in (UNIGRAM, BPE) or not marks_word_starts:
            raise ValueError(
                "Only unigram and BPE models that mark word starts are supported"
            )
        if UNKNOWN not in model.kinds or set(model.kinds) - {
            NORMAL,
            UNKNOWN,
            CONTROL,
            BYTE,
        }:
            raise ValueError(
                "A model needs an unknown piece, and no user-defined or unused ones"
            )
        return model

    @property
    def splits_at_spaces(self) -> bool:
        """Whether the words of a text can be encoded independently."""
        spans_words = any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in self.pieces
        )
        return self.adds_space and not self.character_map and not spans_words

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer that produces the same token ids as the model."""
        tokenizer = Tokenizer(
            self._unigram() if self.algorithm == UNIGRAM else self._bpe()
        )
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeezes_spaces:
            steps.append(
                normalizers.Replace(Regex(rf"\A +|[ {SPACE_MARKER}]+\z|(?<= ) +"), "")
            )
        if self.adds_space:
            steps.append(normalizers.Prepend(SPACE_MARKER))
        tokenizer.normalizer = normalizers.Sequence(steps)
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(
            SPACE_MARKER, "never", split=False
        )
        return tokenizer

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes (surface form) of each token id."""

        def decode_piece(piece: str, kind: int) -> bytes:
            if kind == BYTE:
                return bytes([int(piece.strip("<>"), 16)])
            if kind == NORMAL:
                return piece.replace(SPACE_MARKER, " ").encode()
            return self.unknown_text if kind == UNKNOWN else b""

        return list(map(decode_piece, self.pieces, self.kinds))

    def _unigram(self) -> models.Unigram:
        vocab = [
            (piece, score if kind == NORMAL else _EXCLUDED_PIECE_SCORE)
            for piece, score, kind in zip(
                self.pieces, self.scores, self.kinds, strict=True
            )
        ]
        return models.Unigram(vocab, self.kinds.index(UNKNOWN), self.byte_fallback)

    def _bpe(self) -> models.BPE:
        """Build the BPE model, inferring the merges because the model file does not store them.

        Any two pieces that concatenate to a third form a merge, ordered by descending score.
        SentencePiece breaks ties from the left, which favours the longer left part.
        """
        vocab = {piece: token_id for token_id, piece in enumerate(self.pieces)}
        scores = {
            piece: self.scores[token_id]
            for piece, token_id in vocab.items()
            if self.kinds[token_id] == NORMAL
        }
        merges = sorted(
            (-score, -split, piece[:split], piece[split:])
            for piece, score in scores.items()
            for split in range(1, len(piece))
            if piece[:split] in scores and piece[split:] in scores
        )
        return models.BPE(
            vocab,
            [(left, right) for _, _, left, right in merges],
            unk_token=self.pieces[self.kinds.index(UNKNOWN)],
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field numbers and raw values of a protobuf message."""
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
                else ({1: 8, 5: 4}.get(wire_type), offset)
            )
            if size is None or offset + size > len(message):
                raise ValueError("The model file is damaged or not a protobuf")
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for index, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 0x7F) << 7 * index
        if byte < 0x80:
            return value, offset + index + 1
    raise ValueError("The model file is damaged or not a protobuf")
