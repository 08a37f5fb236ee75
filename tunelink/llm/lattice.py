"""SentencePiece vocabulary and segmentation lattice for sampling subword tokenizations."""

import os
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from tunelink.llm.arrays import (
    mix_hash,
    lengths_to_offsets,
    lengths_to_row_indices,
    find_runs,
)

DEFAULT_MODEL = "piece_bpe_32k.model"
NO_EDGE = -1

_SPACE_MARK = "▁"
_UNIT_END = -1
_FALLBACK_PENALTY = 10.0
# Lead byte thresholds for two-, three- and four-byte UTF-8 characters.
_LEAD_BYTES = (0xC0, 0xE0, 0xF0)

Matches = list[tuple[int, np.ndarray, np.ndarray]]


def _make_binary_array(data: np.ndarray | pa.Buffer, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _offsets(array: pa.LargeBinaryArray) -> np.ndarray:
    return np.frombuffer(array.buffers()[1], np.int64, len(array) + 1)


@dataclass(frozen=True)
class Vocabulary:
    """SentencePiece pieces as bytes, with their log probabilities and a lookup trie.

    Trie node ``n + 1`` is reached by the transition ``trie_steps[n]``, encoded as 256 * parent +
    byte, and completes the piece ``trie_pieces[n]``, if any. ``joinable`` flags the pairs of
    adjacent bytes that occur within a piece.
    """

    surfaces: pa.LargeBinaryArray
    log_probabilities: np.ndarray
    byte_pieces: np.ndarray
    trie_steps: pd.Index
    trie_pieces: np.ndarray
    joinable: np.ndarray
    prefix: str

    @classmethod
    def load(cls, model_file: str | None = None) -> "Vocabulary":
        """Load a model with byte fallback, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

        Unigram model scores are log probabilities. BPE model scores are only integer ranks, so
        their piece probabilities are estimated from the piece ids using Zipf's law.
        """
        model_file = model_file or os.path.join(
            os.environ["TOKENIZER_DIR"], DEFAULT_MODEL
        )
        model = sentencepiece.SentencePieceProcessor(model_file=str(model_file))
        ids = range(model.get_piece_size())
        byte_pieces = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(model.is_byte(int(piece)) for piece in byte_pieces):
            raise ValueError(f"{model_file} has no byte fallback")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_pieces = [
            piece for piece in ids if not any(check(piece) for check in special_checks)
        ]
        surfaces = [b""] * len(ids)
        for byte, piece in enumerate(byte_pieces):
            surfaces[piece] = bytes([byte])

        transitions = {}
        piece_by_node = {}
        joinable = np.zeros((256, 256), bool)
        for piece in normal_pieces:
            surface = surfaces[piece] = (
                model.id_to_piece(piece).replace(_SPACE_MARK, " ").encode()
            )
            node = 0
            for byte in surface:
                node = transitions.setdefault(256 * node + byte, len(transitions) + 1)
            piece_by_node[node] = piece
            joinable[list(surface[:-1]), list(surface[1:])] = True

        scores = np.array([model.get_score(piece) for piece in normal_pieces])
        if (scores == np.rint(scores)).all():
            frequencies = 1 / (np.array(normal_pieces) + 1)
            scores = np.log(frequencies / frequencies.sum())
        log_probabilities = np.full(len(ids), scores.min() - _FALLBACK_PENALTY)
        log_probabilities[normal_pieces] = scores
        return cls(
            pa.array(surfaces, pa.large_binary()),
            log_probabilities,
            byte_pieces.astype(np.int32),
            pd.Index(list(transitions)),
            np.array(
                [piece_by_node.get(node, -1) for node in transitions.values()], np.int32
            ),
            joinable.ravel(),
            " " if model.normalize("a").startswith(_SPACE_MARK) else "",
        )

    def spelling(self, text: str) -> bytes:
        """Encode a text as UTF-8 with the model's prefix; a null or empty text gives no bytes."""
        return (self.prefix + text).encode() if text else b""

    def decode(self, pieces: np.ndarray, counts: np.ndarray) -> list[str]:
        """Decode rows of piece ids to texts, skipping control pieces and replacing invalid UTF-8."""
        surfaces = self.surfaces.take(pieces)
        rows = _make_binary_array(
            surfaces.buffers()[2], _offsets(surfaces)[lengths_to_offsets(counts)]
        )
        texts = (row.decode("utf-8", "replace") for row in rows.to_pylist())
        return [text.removeprefix(self.prefix) for text in texts]

    def matches(self, data: np.ndarray, remaining_bytes: np.ndarray) -> Matches:
        """Return the length, start and id of each match that fits in ``remaining_bytes[start]``.

        Characters without a piece of their own use byte fallback.
        """
        matches = []
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        character_length = np.digitize(data, _LEAD_BYTES) + 1
        has_piece = np.zeros(len(data), bool)
        while len(starts):
            length = len(matches) + 1
            nodes = self.trie_steps.get_indexer(256 * nodes + data[starts + length - 1])
            starts = starts[nodes >= 0]
            nodes = nodes[nodes >= 0]
            pieces = self.trie_pieces[nodes]
            match_starts = starts[pieces >= 0]
            matches.append((length, match_starts, pieces[pieces >= 0]))
            has_piece[match_starts[character_length[match_starts] == length]] = True
            can_extend = remaining_bytes[starts] > length
            starts = starts[can_extend]
            nodes = nodes[can_extend] + 1
        fallback_starts = np.flatnonzero(~has_piece)
        return [(1, fallback_starts, self.byte_pieces[data[fallback_starts]]), *matches]


class Lattice:
    """All segmentations of a batch of texts, weighted by their piece probabilities ** ``alpha``.

    Texts are split into units at boundaries that no piece can span, and identical units share
    edges. An edge is a ``piece`` of a given ``length`` starting at a byte position. ``log_chance``
    is its log probability given that a path reaches that position. This is exact because it
    marginalizes over all continuations.

    A path is an array indexed by byte position, holding each edge at its start position and
    ``NO_EDGE`` elsewhere.
    """

    def __init__(self, vocabulary: Vocabulary, texts: Sequence[str], alpha: float):
        encoded_texts = [vocabulary.spelling(text) for text in texts]
        self.text_offsets = lengths_to_offsets(
            np.array([len(encoded) for encoded in encoded_texts])
        )
        data = np.frombuffer(b"".join(encoded_texts), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~vocabulary.joinable[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[self.text_offsets] = True
        self._unit_offsets = np.flatnonzero(is_boundary)
        units = _make_binary_array(data, self._unit_offsets).dictionary_encode()
        dict_offsets = _offsets(units.dictionary)
        self._unit_nodes = dict_offsets[units.indices.to_numpy()]
        remaining_bytes = np.repeat(
            dict_offsets[1:], np.diff(dict_offsets)
        ) - np.arange(dict_offsets[-1])
        dict_data = np.frombuffer(
            units.dictionary.buffers()[2], np.uint8, dict_offsets[-1]
        )
        self._connect(vocabulary.matches(dict_data, remaining_bytes), remaining_bytes)
        self._weigh(alpha * vocabulary.log_probabilities[self.piece], remaining_bytes)

    def _connect(self, matches: Matches, remaining_bytes: np.ndarray) -> None:
        """Build the edge arrays, sorted by remaining bytes, then node, then descending length."""
        self._degree = np.zeros(len(remaining_bytes), np.int32)
        for _, starts, _ in matches:
            self._degree[starts] += 1
        min_dtype = np.min_scalar_type(remaining_bytes.max(initial=0))
        self._by_room = np.argsort(remaining_bytes.astype(min_dtype), stable=True)
        self._first = np.empty(len(remaining_bytes), np.int64)
        self._first[self._by_room] = np.cumsum(self._degree[self._by_room])
        self.piece, self.length, self._target = np.empty(
            (3, self._degree.sum()), np.int32
        )
        for length, starts, pieces in matches:
            self._first[starts] -= 1
            edges = self._first[starts]
            self.piece[edges], self.length[edges] = pieces, length
            self._target[edges] = np.where(
                remaining_bytes[starts] > length, starts + length, _UNIT_END
            )

    def _weigh(self, log_weights: np.ndarray, remaining_bytes: np.ndarray) -> None:
        """Run the backward pass, vectorized over nodes at the same distance from their unit's end."""
        backward_scores = np.zeros(len(remaining_bytes) + 1)
        for start, count in zip(*find_runs(remaining_bytes[self._by_room])):
            nodes = self._by_room[start : start + count]
            first_edges = self._first[nodes]
            degree = self._degree[nodes]
            edges = slice(first_edges[0], first_edges[-1] + degree[-1])
            edge_scores = log_weights[edges] + backward_scores[self._target[edges]]
            backward_scores[nodes] = totals = np.logaddexp.reduceat(
                edge_scores, first_edges - first_edges[0]
            )
            log_weights[edges] = edge_scores - np.repeat(totals, degree)
        self.log_chance = log_weights
        self._chance = np.exp(log_weights)
        # Each node's last edge absorbs any probability mass lost to rounding.
        self._chance[self._first + self._degree - 1] = np.inf

    def edges_at(self, position: int) -> range:
        unit = self._unit_offsets.searchsorted(position, "right") - 1
        node = self._unit_nodes[unit] + position - self._unit_offsets[unit]
        return range(self._first[node], self._first[node] + self._degree[node])

    def draw(self, seeds: np.ndarray) -> np.ndarray:
        """Sample a path through all texts; each text's segmentation depends only on its own seed."""
        path = np.full(self.text_offsets[-1], NO_EDGE, np.int32)
        positions = self._unit_offsets[:-1]
        nodes = self._unit_nodes
        text_ids = lengths_to_row_indices(
            np.diff(positions.searchsorted(self.text_offsets))
        )
        seeds = (seeds.view(np.int64) - self.text_offsets[:-1])[text_ids]
        while len(positions):
            edges = self._first[nodes]
            residual = (mix_hash(seeds + positions) >> 11) * 2.0**-53 - self._chance[
                edges
            ]
            pending = np.flatnonzero(residual >= 0)
            while len(pending):
                edges[pending] += 1
                residual[pending] -= self._chance[edges[pending]]
                pending = pending[residual[pending] >= 0]
            path[positions] = edges
            active = np.flatnonzero(self._target[edges] != _UNIT_END)
            edges, seeds = edges[active], seeds[active]
            positions = positions[active] + self.length[edges]
            nodes = self._target[edges]
        return path
