"""Parsing of a SentencePiece model file into the piece table used by the lattice join."""

import itertools
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
from sentencepiece import SentencePieceProcessor

SPACE_MARKER = "▁"
# A merge is encoded as an integer that sorts by rank, then by position in a word of under 1,024 characters.
RANK_STEP, POSITION_STEP = 2048, 2

# Field numbers and enum values from the model file's public protobuf schema.
_TRAINER_SPEC, _NORMALIZER_SPEC = 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_UNIGRAM, _BPE = 1, 2


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model. Pieces use literal spaces instead of the space marker."""

    content: bytes

    @classmethod
    def read(cls, path: str) -> "PieceModel":
        """Read a ``.model`` file on the driver."""
        model = cls(Path(path).read_bytes())
        trainer_spec = _parse_protobuf_fields(
            _parse_protobuf_fields(model.content).get(_TRAINER_SPEC, b"")
        )
        if trainer_spec.get(_MODEL_TYPE, _UNIGRAM) not in (
            _UNIGRAM,
            _BPE,
        ) or trainer_spec.get(_SPACE_AS_SUFFIX):
            raise ValueError(
                f"{path} is not a unigram or BPE model whose pieces start with their space."
            )
        return model

    @cached_property
    def processor(self) -> SentencePieceProcessor:
        """The SentencePiece processor for this model."""
        return SentencePieceProcessor(model_proto=self.content)

    @cached_property
    def is_bpe(self) -> bool:
        """Whether this is a BPE model, whose scores rank merges. Unigram scores are log probabilities."""
        return (
            _parse_protobuf_fields(self._sections.get(_TRAINER_SPEC, b"")).get(
                _MODEL_TYPE
            )
            == _BPE
        )

    @cached_property
    def adds_space(self) -> bool:
        """Whether a space is prepended to every non-empty text."""
        return bool(self._normalizer.get(_ADD_DUMMY_PREFIX, True))

    @cached_property
    def rewrites_text(self) -> bool:
        """Whether normalization does more than prepend a space, and is therefore lossy."""
        return bool(
            self._normalizer.get(_CHARACTER_MAP)
            or self._normalizer.get(_REMOVE_EXTRA_SPACES, True)
        )

    @cached_property
    def pieces(self) -> dict[str, tuple[int, float]]:
        """The id and score of each piece, excluding control, unknown, unused and byte pieces."""
        processor = self.processor
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        regular_ids = [
            i
            for i in range(len(processor))
            if not any(is_special(i) for is_special in special_checks)
        ]
        return {
            processor.id_to_piece(i).replace(SPACE_MARKER, " "): (
                i,
                processor.get_score(i),
            )
            for i in regular_ids
        }

    @cached_property
    def byte_ids(self) -> list[int]:
        """The ids of bytes 0 to 255, used to encode unknown characters. Empty if the model has no byte fallback."""
        ids = [self.processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        return ids if all(map(self.processor.is_byte, ids)) else []

    def spellings(self) -> list[bytes]:
        """Return the decoded bytes for each id. Control ids decode to empty bytes."""
        bytes_by_id = {
            piece_id: piece.encode() for piece, (piece_id, _) in self.pieces.items()
        }
        bytes_by_id |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(self.byte_ids)
        }
        bytes_by_id[self.processor.unk_id()] = self.processor.decode(
            [self.processor.unk_id()]
        ).encode()
        return [
            bytes_by_id.get(piece_id, b"") for piece_id in range(len(self.processor))
        ]

    def separable_bytes(self) -> np.ndarray:
        """Return a mask of the byte pairs that span a character boundary and are not adjacent in any piece."""
        separable = np.ones((256, 256), bool)
        separable[:, 0x80:0xC0] = False
        for first, second in {
            pair for piece in self.pieces for pair in itertools.pairwise(piece.encode())
        }:
            separable[first, second] = False
        return separable

    def merges(self) -> dict[str, list[int]]:
        """Map each piece reachable by BPE to the merges that build it from its characters.

        A higher-priority merge whose inputs do not exist yet is ordered directly after the merge that completes them.
        """
        scores = sorted({score for _, score in self.pieces.values()}, reverse=True)
        rank_by_score = {score: rank for rank, score in enumerate(scores)}
        ranks = {
            piece: rank_by_score[score] for piece, (_, score) in self.pieces.items()
        }
        merges_by_piece = {}
        for piece in self.pieces:
            boundaries, merges, max_merge = list(range(len(piece) + 1)), [], -1
            while candidates := [
                (ranks[piece[start:end]], start, middle)
                for start, middle, end in zip(
                    boundaries, boundaries[1:], boundaries[2:]
                )
                if piece[start:end] in ranks
            ]:
                rank, start, middle = min(candidates)
                merge = rank * RANK_STEP + start * POSITION_STEP
                merges.append(max(max_merge, merge) + (merge == max_merge))
                max_merge = max(max_merge, merge)
                boundaries.remove(middle)
            if len(boundaries) == 2:
                merges_by_piece[piece] = merges
        return merges_by_piece

    @cached_property
    def _sections(self) -> dict:
        return _parse_protobuf_fields(self.content)

    @cached_property
    def _normalizer(self) -> dict:
        return _parse_protobuf_fields(self._sections.get(_NORMALIZER_SPEC, b""))


def _parse_protobuf_fields(message: bytes) -> dict[int, int | bytes]:
    """Return the last value of each field in a protobuf message. SentencePiece does not expose these settings."""
    stream, fields = iter(message), {}

    def read_varint() -> int:
        value = 0
        for i, byte in enumerate(stream):
            value |= (byte & 0x7F) << 7 * i
            if byte < 0x80:
                break
        return value

    while tag := read_varint():
        field_number, wire_type = divmod(tag, 8)
        fields[field_number] = (
            read_varint()
            if wire_type == 0
            else bytes(
                itertools.islice(stream, {1: 8, 5: 4}.get(wire_type) or read_varint())
            )
        )
    return fields
