"""A SentencePiece model compiled to a weighted finite-state transducer over the tropical semiring.

The cascade is normaliser ∘ lexicon* ∘ merge filter. The lexicon is a byte-level trie that emits each piece with
its negated score as the cost, plus a penalised byte fallback for out-of-vocabulary characters. Only BPE models use
the merge filter. Composing an input with the cascade gives an acyclic lattice whose shortest path is the encoding.
Each step is vectorised over a batch of inputs.
"""

import re
from functools import cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tickerpulse.llm.buffers import (
    from_bytes,
    lengths_to_offsets,
    run_offsets,
    to_byte_buffer,
)
from tickerpulse.llm.merge_filter import MergeFilter
from tickerpulse.llm.normaliser import SPACE_MARK, Normaliser

# Enum values for the piece and model types in a SentencePiece model file.
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2

_FALLBACK_PENALTY = 10
# Vectorisation is only worthwhile while at least this many inputs are still active.
_MIN_BATCH_SIZE = 8


class PieceTransducer:
    """A tokeniser compiled from a parsed model file. Uses a plain space internally for the whitespace marker."""

    def __init__(self, model):
        _check_supported(model)
        self._normaliser = Normaliser(model.normalizer_spec)
        texts = [piece.piece.replace(SPACE_MARK, " ") for piece in model.pieces]
        piece_types = np.array([piece.type for piece in model.pieces])
        ids = {
            texts[piece_id]: int(piece_id)
            for piece_id in np.flatnonzero(piece_types == _NORMAL)
        }
        self._unknown = int(np.argmax(piece_types == _UNKNOWN))
        self._costs = -np.array([piece.score for piece in model.pieces])
        self._costs[self._unknown] = (
            self._costs[piece_types == _NORMAL].max() + _FALLBACK_PENALTY
        )
        self._byte_ids = np.array(
            [texts.index(f"<0x{value:02X}>") for value in range(256)], np.int32
        )
        self._filter = (
            MergeFilter(ids, self._costs)
            if model.trainer_spec.model_type == _BPE
            else None
        )
        reachable_pieces = sorted(self._filter.reachable if self._filter else ids)
        self._compile_lexicon({text.encode(): ids[text] for text in reachable_pieces})
        self._compile_inverse(ids, model.trainer_spec.unk_surface)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as piece ids. All paths pass through the byte boundaries that no piece spans, so the
        input is split there and duplicate segments share one lattice."""
        data, offsets = to_byte_buffer(self._normaliser.apply(texts))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._never_joined[
            (data[:-1].astype(np.uint16) << 8) | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = from_bytes(data, boundaries).dictionary_encode()
        encoded = self._transduce(*to_byte_buffer(segments.dictionary)).take(
            segments.indices
        )
        return pa.ListArray.from_arrays(
            encoded.offsets.take(np.searchsorted(boundaries, offsets)), encoded.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text using the deterministic inverse transducer."""
        vocab_size = len(self._costs)
        flat_ids = ids.flatten().fill_null(self._unknown).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < vocab_size), flat_ids, self._unknown
        )
        row_offsets = lengths_to_offsets(
            pc.list_value_length(ids).fill_null(0).to_numpy()
        )
        text_pieces_before = lengths_to_offsets(self._begins_text[flat_ids])
        flat_ids[
            text_pieces_before[:-1]
            == np.repeat(text_pieces_before[row_offsets[:-1]], np.diff(row_offsets))
        ] += vocab_size
        data, offsets = to_byte_buffer(self._surfaces.take(flat_ids))
        decoded_bytes = from_bytes(data, offsets[row_offsets])
        try:
            return decoded_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape")
                for text in decoded_bytes.to_pylist()
            )
            return pa.array([re.sub("[\udc80-\udcff]", "�", text) for text in escaped])

    def _compile_lexicon(self, pieces: dict[bytes, int]) -> None:
        """Build the trie. State 0 is the root; every other state id is the 1-based index of its incoming transition."""
        transitions, outputs = {}, {}
        self._never_joined = _is_char_start(np.arange(1 << 16))
        for piece, piece_id in pieces.items():
            state = 0
            for value in piece:
                state = transitions.setdefault(state << 8 | value, len(transitions) + 1)
            outputs[state] = piece_id
        self._never_joined[
            [a << 8 | b for piece in pieces for a, b in pairwise(piece)]
        ] = False
        self._moves = pd.Index(list(transitions), dtype=np.int64)
        self._emitted = np.full(len(transitions) + 1, -1, np.int32)
        self._emitted[list(outputs)] = list(outputs.values())

    def _compile_inverse(self, ids: dict[str, int], unknown_surface: str) -> None:
        """Build the decoding table: the bytes for each id, followed by the variants used at the start of a text."""
        fixed = {
            int(piece_id): bytes([value])
            for value, piece_id in enumerate(self._byte_ids)
        }
        fixed[self._unknown] = unknown_surface.encode()
        prefix = " " if self._normaliser.adds_prefix or self._normaliser.trims else ""
        inner = fixed | {piece_id: text.encode() for text, piece_id in ids.items()}
        leading = fixed | {
            piece_id: text.removeprefix(prefix).encode()
            for text, piece_id in ids.items()
        }
        all_ids = range(len(self._costs))
        self._surfaces = pa.array(
            [
                surfaces.get(piece_id, b"")
                for surfaces in (inner, leading)
                for piece_id in all_ids
            ]
        )
        skipped = [None, b""] if self._normaliser.trims else [None]
        self._begins_text = np.array(
            [leading.get(piece_id) not in skipped for piece_id in all_ids]
        )

    def _transduce(self, data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        ends, pieces = self._shortest_paths(offsets, *self._lattice(data, offsets))
        piece_per_byte = np.repeat(pieces, np.diff(ends, prepend=0))
        is_fallback = piece_per_byte == self._unknown
        emit_mask = is_fallback.copy()
        emit_mask[ends - 1] = True
        ids = np.where(is_fallback, self._byte_ids[data], piece_per_byte)[emit_mask]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(emit_mask)[offsets].astype(np.int32), ids
        )

    def _lattice(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Compose the inputs with the lexicon and return the start, end and piece id of every arc."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        char_offsets = np.append(
            np.flatnonzero(_is_char_start(data)), len(data)
        ).astype(np.int32)
        char_ends = np.zeros(len(data), np.int32)
        char_ends[char_offsets[:-1]] = char_offsets[1:]
        needs_fallback = char_ends > 0
        arcs = []
        start = end = char_offsets[:-1]
        state = np.zeros(len(start), np.int64)
        while len(start):
            state = self._moves.get_indexer(state << 8 | data[end]) + 1
            end, piece = end + 1, self._emitted[state]
            matched = np.flatnonzero(piece >= 0)
            arcs.append(
                (arc_starts := start[matched], arc_ends := end[matched], piece[matched])
            )
            needs_fallback[arc_starts[char_ends[arc_starts] == arc_ends]] = False
            active = np.flatnonzero((state > 0) & ~is_boundary[end])
            start = start[active]
            end = end[active]
            state = state[active]
        fallback_starts = np.flatnonzero(needs_fallback).astype(np.int32)
        arcs.append(
            (
                fallback_starts,
                char_ends[fallback_starts],
                np.full(len(fallback_starts), self._unknown, np.int32),
            )
        )
        return [np.concatenate(part) for part in zip(*arcs)]

    def _shortest_paths(
        self,
        offsets: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        pieces: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the arc ends and piece ids on each input's shortest path, relaxing arcs in topological order.

        The merge filter allows only one path into each position, so the last piece fully determines the state.
        """
        num_nodes = offsets[-1] + 1
        depths = (np.arange(num_nodes - 1) - np.repeat(offsets[:-1], np.diff(offsets)))[
            starts
        ]
        depths = depths.astype(np.min_scalar_type(depths.max(initial=0)))
        order = np.argsort(depths, kind="stable")
        distance = np.full(num_nodes, np.inf)
        backpointers = np.zeros(num_nodes, np.int32)
        last_piece = np.zeros(num_nodes, np.int32)
        lengths = np.sort(np.diff(offsets, prepend=[0] * _MIN_BATCH_SIZE))
        num_batched_arcs = np.count_nonzero(
            depths <= max(int(lengths[-_MIN_BATCH_SIZE]), 64)
        )
        for low, high in pairwise(run_offsets(depths[order[:num_batched_arcs]])):
            arcs = order[low:high]
            start = starts[arcs]
            end = ends[arcs]
            piece = pieces[arcs]
            weight = self._costs[piece]
            if low:
                weight += distance[start] + (
                    self._filter.weights(last_piece[start], piece)
                    if self._filter
                    else 0
                )
            improved = np.flatnonzero(weight < distance[end])
            end = end[improved]
            distance[end], backpointers[end], last_piece[end] = (
                weight[improved],
                start[improved],
                piece[improved],
            )
        arc_weight = cache(self._weight_after)
        distance_view, backpointer_view, last_piece_view = map(
            memoryview, (distance, backpointers, last_piece)
        )
        for start, end, piece in zip(
            *[
                memoryview(part[order[num_batched_arcs:]])
                for part in (starts, ends, pieces)
            ]
        ):
            if (
                weight := distance_view[start]
                + arc_weight(last_piece_view[start], piece)
            ) < distance_view[end]:
                distance_view[end], backpointer_view[end], last_piece_view[end] = (
                    weight,
                    start,
                    piece,
                )
        path = _backtrack(backpointers, offsets[1:])
        return path, last_piece[path]

    def _weight_after(self, prev_piece: int, piece: int) -> float:
        filter_weight = (
            self._filter.weights(np.array([prev_piece]), np.array([piece]))[0]
            if self._filter
            else 0
        )
        return float(self._costs[piece] + filter_weight)


def _backtrack(backpointers: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Follow the backpointers from `positions` and return the visited positions in ascending order."""
    on_path = np.zeros(len(backpointers), bool)
    on_path[0] = True
    while len(positions):
        on_path[positions] = True
        positions = backpointers[positions]
        positions = positions[~on_path[positions]]
    return np.flatnonzero(on_path)[1:]


def _is_char_start(values: np.ndarray) -> np.ndarray:
    return values & 0xC0 != 0x80


def _check_supported(model) -> None:
    trainer = model.trainer_spec
    normaliser = model.normalizer_spec
    requirements = {
        "be of type unigram or BPE": trainer.model_type in (_UNIGRAM, _BPE),
        "have byte fallback": trainer.byte_fallback,
        "mark spaces before words": normaliser.escape_whitespaces
        and not trainer.treat_whitespace_as_suffix,
        "have no rules for decoding": not model.denormalizer_spec.precompiled_charsmap,
        "have no user-defined or unused pieces": all(
            piece.type in (_NORMAL, _UNKNOWN, _CONTROL, _BYTE) for piece in model.pieces
        ),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"the SentencePiece model must {' and '.join(unmet)}")
