"""Load a SentencePiece model file into serialisable values that can be sent to executors."""

from dataclasses import dataclass
from pathlib import Path

import numpy as np
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

_SPACE_MARKER = "▁"
_PIECE_TYPES = ModelProto.SentencePiece


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE vocabulary.

    `pieces` maps each NORMAL piece to its id. Every id has a score and two surface forms: the
    default (`spellings`) and the one used at the start of a text (`opening_spellings`).
    `byte_ids` is None when byte fallback is disabled.
    """

    library: SentencePieceProcessor
    is_bpe: bool
    pieces: dict[str, int]
    scores: np.ndarray
    byte_ids: np.ndarray | None
    spellings: list[bytes]
    opening_spellings: list[bytes]
    squeezes_blanks: bool


def load_piece_model(path: str) -> PieceModel:
    """Load a `.model` file, rejecting unsupported features like user-defined or unused pieces."""
    serialised = Path(path).read_bytes()
    model = ModelProto.FromString(serialised)
    processor = SentencePieceProcessor(model_proto=serialised)
    trainer = model.trainer_spec
    normaliser = model.normalizer_spec
    pieces = {
        entry.piece: i
        for i, entry in enumerate(model.pieces)
        if entry.type == _PIECE_TYPES.NORMAL
    }
    if (
        trainer.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or trainer.treat_whitespace_as_suffix
        or model.denormalizer_spec.precompiled_charsmap
        or any(
            entry.type in (_PIECE_TYPES.USER_DEFINED, _PIECE_TYPES.UNUSED)
            for entry in model.pieces
        )
        or not pieces.keys() >= set("".join(pieces))
    ):
        raise ValueError(f"{path} is no plain unigram or BPE model")

    def decode_piece(entry: ModelProto.SentencePiece, strip_prefix: str) -> bytes:
        if entry.type == _PIECE_TYPES.BYTE:
            return bytes.fromhex(entry.piece[3:5])
        if entry.type == _PIECE_TYPES.UNKNOWN:
            return trainer.unk_surface.encode()
        if entry.type == _PIECE_TYPES.CONTROL:
            return b""
        return (
            entry.piece.removeprefix(strip_prefix).replace(_SPACE_MARKER, " ").encode()
        )

    prefix = (
        _SPACE_MARKER
        if normaliser.add_dummy_prefix or normaliser.remove_extra_whitespaces
        else ""
    )
    byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    return PieceModel(
        library=processor,
        is_bpe=trainer.model_type == TrainerSpec.BPE,
        pieces=pieces,
        scores=np.array([entry.score for entry in model.pieces]),
        byte_ids=np.array(byte_ids) if trainer.byte_fallback else None,
        spellings=[decode_piece(entry, "") for entry in model.pieces],
        opening_spellings=[decode_piece(entry, prefix) for entry in model.pieces],
        squeezes_blanks=normaliser.remove_extra_whitespaces,
    )
