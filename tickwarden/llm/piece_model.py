"""Reading a SentencePiece model file, and rebuilding it from the parts of the ``tokenizers`` library."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

SPACE_MARKER = "▁"

# Enum values from SentencePiece's model schema: piece types, then model types.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2


@dataclass(frozen=True)
class Piece:
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """The model fields that determine how text is encoded. A piece's id is its index in ``pieces``."""

    pieces: list[Piece]
    kind: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    adds_prefix: bool
    squeezes_spaces: bool

    @classmethod
    def parse(cls, serialized: bytes) -> PieceModel:
        """Parse a serialized model. Field numbers and defaults come from SentencePiece's protobuf schema."""
        fields = list(_iter_protobuf_fields(serialized))
        trainer, normalizer = (
            dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (2, 3)
        )
        if (
            trainer.get(3, UNIGRAM) not in (UNIGRAM, BPE)
            or trainer.get(24)
            or not normalizer.get(5, True)
        ):
            raise ValueError(
                "only unigram and BPE models that mark the start of a word are supported"
            )
        pieces = (
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == 1
        )
        return cls(
            pieces=[
                Piece(
                    p[1].decode(),
                    *struct.unpack("<f", p.get(2, bytes(4))),
                    p.get(3, NORMAL),
                )
                for p in pieces
            ],
            kind=trainer.get(3, UNIGRAM),
            byte_fallback=bool(trainer.get(35)),
            unknown_surface=trainer.get(44, " ⁇ ".encode()).decode(),
            character_map=normalizer.get(2, b""),
            adds_prefix=bool(normalizer.get(3, True)),
            squeezes_spaces=bool(normalizer.get(4, True)),
        )

    @property
    def encodes_words_apart(self) -> bool:
        """Whether encoding each word independently gives the same ids as encoding the whole text."""
        spans_words = any(
            SPACE_MARKER in piece.text.lstrip(SPACE_MARKER) for piece in self.pieces
        )
        return (
            self.adds_prefix
            and not spans_words
            and (self.squeezes_spaces or not self.character_map)
        )

    def surface(self, piece: Piece) -> bytes:
        """Return the bytes that a piece decodes to."""
        if piece.kind == BYTE:
            return bytes.fromhex(piece.text[3:5])
        return (
            {CONTROL: "", UNKNOWN: self.unknown_surface}
            .get(piece.kind, piece.text.replace(SPACE_MARKER, " "))
            .encode()
        )

    def tokenizer(self) -> Tokenizer:
        """Build an equivalent tokenizer. As in SentencePiece, control piece names are treated as ordinary text."""
        tokenizer = Tokenizer(
            self._unigram() if self.kind == UNIGRAM else self._pair_merges()
        )
        normalizer_steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeezes_spaces:
            normalizer_steps += [
                normalizers.Replace(Regex(" {2,}"), " "),
                normalizers.Replace(Regex(r"\A | \z"), ""),
            ]
        if self.adds_prefix:
            normalizer_steps.append(normalizers.Prepend(SPACE_MARKER))
        tokenizer.normalizer = normalizers.Sequence(
            [*normalizer_steps, normalizers.Replace(" ", SPACE_MARKER)]
        )
        if self.kind == UNIGRAM:
            tokenizer.pre_tokenizer = self._name_breaker()
        decoder_steps = [
            decoders.Replace(SPACE_MARKER, " "),
            decoders.ByteFallback(),
            decoders.Fuse(),
        ]
        tokenizer.decoder = decoders.Sequence(
            [*decoder_steps, decoders.Strip(" ", left=int(self.adds_prefix))]
        )
        return tokenizer

    def _unknown_id(self) -> int:
        return [piece.kind for piece in self.pieces].index(UNKNOWN)

    def _unigram(self) -> models.Unigram:
        scores = [piece.score for piece in self.pieces if piece.kind == NORMAL]
        min_score = min(scores)
        max_score = max(*scores, 0.0)

        def get_score(piece: Piece) -> float:
            return {
                NORMAL: piece.score,
                USER_DEFINED: len(piece.text) * max_score - 0.1,
            }.get(piece.kind, min_score)

        return models.Unigram(
            [(p.text, get_score(p)) for p in self.pieces],
            self._unknown_id(),
            self.byte_fallback,
        )

    def _name_breaker(self) -> pre_tokenizers.Split:
        """Build a pre-tokenizer that splits control and byte piece names so the unigram model cannot match them."""
        special_names = (
            piece.text
            for piece in self.pieces
            if piece.kind not in (NORMAL, USER_DEFINED)
        )
        split_pattern = "|".join(
            f"{re.escape(name[0])}(?={re.escape(name[1:])})" for name in special_names
        )
        return pre_tokenizers.Split(Regex(split_pattern), "merged_with_previous")

    def _pair_merges(self) -> models.BPE:
        """Build a BPE model with a merge for every pair of pieces that forms a third, ranked by the third's score.

        SentencePiece breaks ties by taking the leftmost merge. Ranking longer left parts first has the same effect:
        the left piece keeps growing before a new one starts. This is required to encode runs of spaces correctly.
        """
        if any(piece.kind in (USER_DEFINED, UNUSED) for piece in self.pieces):
            raise ValueError(
                "BPE models with user-defined or unused pieces are not supported"
            )
        scores = {
            piece.text: piece.score for piece in self.pieces if piece.kind == NORMAL
        }
        splits = ((text[:i], text[i:]) for text in scores for i in range(1, len(text)))
        merges = [
            (left, right)
            for left, right in splits
            if left in scores and right in scores
        ]
        merges.sort(key=lambda pair: (-scores[pair[0] + pair[1]], -len(pair[0])))
        vocab = {piece.text: piece_id for piece_id, piece in enumerate(self.pieces)}
        unk_token = self.pieces[self._unknown_id()].text
        return models.BPE(
            vocab,
            merges,
            unk_token=unk_token,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield a protobuf message's (field number, value) pairs: varints as integers, everything else as raw bytes."""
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
                raise ValueError("not a SentencePiece model")
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, offset + i + 1
    raise ValueError("not a SentencePiece model")
