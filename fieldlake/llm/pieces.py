"""SentencePiece tokenization for Arrow string arrays."""

from __future__ import annotations

from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from fieldlake.llm.arrays import flatten_bytes
from fieldlake.llm.fragments import FragmentCache, safe_cuts

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Appended to a serialized model to set `normalizer_spec.add_dummy_prefix = false`. Protobuf keeps a field's last value.
_DISABLE_DUMMY_PREFIX = b"\x1a\x02\x18\x00"


@dataclass(frozen=True)
class PieceModel:
    """The contents of a `.model` file. It is serialized with the task closure, so executors do not need the file."""

    definition: bytes

    @classmethod
    def from_file(cls, path: str | Path) -> PieceModel:
        """Load a model and validate that it prepends one space and otherwise preserves whitespace."""
        model_proto = Path(path).read_bytes()
        pieces = SentencePieceProcessor(model_proto=model_proto).encode(
            " a  b ", out_type=str
        )
        if "".join(pieces).replace(_SPACE_MARK, " ") != "  a  b ":
            raise ValueError(
                f"{path} changes the white space of texts, so its pieces cannot be placed in them"
            )
        return cls(model_proto)

    def codec(self) -> PieceCodec:
        """Create a codec for use within a single task."""
        return PieceCodec(self)


def _piece_bytes(processor: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = processor.id_to_piece(piece_id)
    return (
        bytes.fromhex(piece[3:5])
        if processor.is_byte(piece_id)
        else piece.replace(_SPACE_MARK, " ").encode()
    )


class PieceCodec:
    """Encodes texts that already include the model's dummy prefix (a leading space).

    Attributes:
        tokens: the bytes of each token, indexed by token id.
    """

    def __init__(self, model: PieceModel) -> None:
        processor = SentencePieceProcessor(
            model_proto=model.definition + _DISABLE_DUMMY_PREFIX
        )
        self.tokens = pa.array(
            [_piece_bytes(processor, piece_id) for piece_id in range(len(processor))],
            pa.binary(),
        )
        data, bounds = flatten_bytes(self.tokens)
        interior_offsets = np.setdiff1d(np.arange(len(data)), bounds)
        pair_in_vocab = np.zeros((256, 256), bool)
        pair_in_vocab[data[interior_offsets - 1], data[interior_offsets]] = True

        def build_split_mask(text: np.ndarray) -> np.ndarray:
            """Mark split points that preserve tokenization because no piece contains the surrounding byte pair."""
            mask = safe_cuts(text)
            offsets = np.flatnonzero(mask)
            mask[offsets] = ~pair_in_vocab[text[offsets - 1], text[offsets]]
            return mask

        def encode_fragments(fragments: list[bytes]) -> list[list[int]]:
            return processor.encode(
                [fragment.decode() for fragment in fragments], num_threads=1
            )

        self._memo = FragmentCache(
            encode_fragments, pa.list_(pa.int32()), build_split_mask
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the bounds of each text."""
        encoded, fragment_bounds = self._memo(texts)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[
            fragment_bounds
        ].astype(np.int64)
