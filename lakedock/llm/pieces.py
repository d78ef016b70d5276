"""Batch tokenization with a SentencePiece model."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from lakedock.llm.tokens import CachedWordTokenizer
from lakedock.llm.words import flatten_bytes

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# Serialized protobuf for ``normalizer_spec { add_dummy_prefix: false }``. Appending it overrides the model's setting.
_DISABLE_DUMMY_PREFIX = b"\x1a\x02\x18\x00"

# Detects normalization: every SentencePiece normalizer modifies this text, as does extra whitespace removal.
_PROBE_TEXT = " A  \N{LATIN SMALL LIGATURE FI}éé\t\x01 "


def default_piece_model() -> str:
    """Return the path of the default SentencePiece model, in the directory set by the ``TOKENIZER_DIR`` env var."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceTokenizer(CachedWordTokenizer):
    """Encodes texts without the model's dummy prefix. The caller is responsible for adding any leading space.

    Texts are split between any two bytes that are never adjacent in the vocabulary, since no piece can span them.
    If the model normalizes its input, texts are encoded without splitting.
    """

    def __init__(self, model: bytes) -> None:
        super().__init__()
        self._processor = SentencePieceProcessor(
            model_proto=model + _DISABLE_DUMMY_PREFIX
        )
        self._may_join = np.ones((256, 256), bool)
        if self._processor.normalize(_PROBE_TEXT) == _PROBE_TEXT.replace(
            " ", _SPACE_MARKER
        ):
            self._may_join = _build_byte_adjacency(self.spellings())

    def spellings(self) -> list[bytes]:
        def token_to_bytes(token_id: int) -> bytes:
            piece = self._processor.id_to_piece(token_id)
            if self._processor.is_byte(token_id):
                return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
            return piece.replace(_SPACE_MARKER, " ").encode()

        return list(map(token_to_bytes, range(self._processor.get_piece_size())))

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._may_join.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_word(self, word: bytes) -> list[int]:
        return self._processor.encode(word)


def _build_byte_adjacency(vocab: list[bytes]) -> np.ndarray:
    """Return a boolean matrix of the byte pairs that can be adjacent within a piece or a UTF-8 character."""
    data, offsets = flatten_bytes(pa.array(vocab, pa.large_binary()))
    non_initial_idx = np.setdiff1d(np.arange(len(data)), offsets)
    adjacency = np.zeros((256, 256), bool)
    adjacency[data[non_initial_idx - 1], data[non_initial_idx]] = True
    adjacency[:, 0x80:0xC0] = True
    # The model also treats a literal space marker in the input as a space.
    marker_bytes = _SPACE_MARKER.encode()
    adjacency[:, marker_bytes[0]] |= adjacency[:, ord(" ")]
    adjacency[marker_bytes[-1]] |= adjacency[ord(" ")]
    return adjacency
