"""Array-backed SentencePiece vocabulary: piece bytes, log probabilities and a lookup trie."""

from __future__ import annotations

import os
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from wardbook.llm.arrays import RaggedArray, lengths_to_offsets

SPACE = ord(" ")
_DEFAULT_MODEL = "piece_bpe_32k.model"
# A model that round-trips this string neither normalises text nor drops rare characters.
_PROBE_TEXT = " A  \ufb01\t\U00013000 "


class Vocabulary(NamedTuple):
    """A SentencePiece vocabulary stored as NumPy arrays.

    ``surfaces`` and ``surface_offsets`` hold the bytes of every piece id, with literal spaces.

    The trie's root is state 1. ``steps[state, symbols[byte]]`` is the next state, or 0 if there is
    none. ``state_pieces`` maps each state to the id of the piece ending there, or -1.
    ``joined[a + 256 * b]`` is true if any piece contains byte ``a`` directly followed by ``b``.
    """

    surfaces: np.ndarray
    surface_offsets: np.ndarray
    log_probabilities: np.ndarray
    byte_pieces: np.ndarray
    symbols: np.ndarray
    steps: np.ndarray
    state_pieces: np.ndarray
    joined: np.ndarray

    def decode(self, ids: RaggedArray) -> RaggedArray:
        """Decode each row of ids to bytes, stripping the leading space added during encoding."""
        pieces = (
            RaggedArray(self.surfaces, self.surface_offsets)
            .to_binary()
            .take(ids.values)
        )
        data, piece_offsets = RaggedArray.of_bytes(pieces)
        starts = piece_offsets[ids.offsets[:-1]]
        lengths = np.diff(piece_offsets[ids.offsets])
        has_prefix = lengths > 0
        has_prefix[has_prefix] = data[starts[has_prefix]] == SPACE
        return RaggedArray(
            np.delete(data, starts[has_prefix]),
            lengths_to_offsets(lengths - has_prefix),
        )


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Load a lossless SentencePiece model with byte fallback, by default from ``TOKENIZER_DIR``.

    Unigram scores are already log probabilities. BPE scores are only merge ranks, so piece
    probabilities are derived from the ranks using Zipf's law.
    """
    if model_file is None:
        model_file = os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_MODEL)
    model = SentencePieceProcessor(model_file=model_file)
    if (
        model.decode(model.encode(_PROBE_TEXT)) != _PROBE_TEXT
        or model.encode_as_pieces("a")[0][0] != "▁"
    ):
        raise ValueError(
            "The model must have byte fallback and a leading space, and not normalise"
        )
    ids = range(model.get_piece_size())
    byte_pieces = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    pieces = {
        i: model.id_to_piece(i).replace("▁", " ").encode()
        for i in ids
        if not any(is_special(i) for is_special in special_checks)
    }
    surfaces = {**pieces, **{i: bytes([byte]) for byte, i in enumerate(byte_pieces)}}

    scores = np.array([model.get_score(i) for i in ids])
    if (scores == np.rint(scores)).all():
        frequencies = 1 / np.arange(1, len(pieces) + 1)
        scores[list(pieces)] = np.log(frequencies / frequencies.sum())
    scores[byte_pieces] = scores[list(pieces)].min()
    bigram_mask = np.zeros(1 << 16, bool)
    bigram_mask[
        [a + 256 * b for piece in pieces.values() for a, b in pairwise(piece)]
    ] = True
    surface_array = RaggedArray.of_bytes(pa.array([surfaces.get(i, b"") for i in ids]))
    return Vocabulary(
        *surface_array,
        scores,
        np.array(byte_pieces, np.int32),
        *_build_trie(pieces),
        bigram_mask,
    )


def _build_trie(pieces: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    prefixes = sorted(
        {piece[:end] for piece in pieces.values() for end in range(len(piece) + 1)}
    )
    states = {prefix: state for state, prefix in enumerate(prefixes, 1)}
    alphabet = sorted(set(b"".join(pieces.values())))
    symbols = np.zeros(256, np.uint8)
    symbols[alphabet] = np.arange(1, len(alphabet) + 1)
    transitions = np.zeros(
        (len(states) + 1, len(alphabet) + 1), np.min_scalar_type(len(states))
    )
    parents, last_bytes = zip(
        *((states[prefix[:-1]], prefix[-1]) for prefix in prefixes[1:])
    )
    transitions[parents, symbols[list(last_bytes)]] = np.arange(2, len(states) + 1)
    state_pieces = np.full(len(states) + 1, -1, np.int32)
    state_pieces[[states[piece] for piece in pieces.values()]] = list(pieces)
    return symbols, transitions, state_pieces
