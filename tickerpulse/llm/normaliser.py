"""SentencePiece normalisation, the model's first transducer: character rules such as NFKC, then whitespace rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickerpulse.llm.buffers import from_bytes, lengths_to_offsets, to_byte_buffer

SPACE_MARK = "▁"


class Normaliser:
    """Apply a model's normaliser settings. The output uses a plain space for the model's whitespace marker."""

    def __init__(self, settings):
        self.adds_prefix = settings.add_dummy_prefix
        self.trims = settings.remove_extra_whitespaces
        self._rules = (
            _CharacterRules(settings.precompiled_charsmap)
            if settings.precompiled_charsmap
            else None
        )

    def apply(self, texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        is_empty = pc.equal(texts, "")
        if self._rules:
            texts = self._rules.rewrite(*to_byte_buffer(texts)).cast(pa.string())
        if self.trims:
            texts = pc.replace_substring_regex(pc.ascii_ltrim(texts, " "), "  +", " ")
        if self.adds_prefix:
            texts = pc.if_else(
                is_empty, texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        return pc.ascii_rtrim(texts, " ") if self.trims else texts


class _CharacterRules:
    """A precompiled character map, stored as the trie size, a byte-level double-array trie and the replacements.

    Each trie cell stores its label in bits 0 to 7 and 31, a final-state flag in bit 8, and the offset to its children
    in the remaining bits. A final state's child with label 0 stores the offset of the replacement.
    """

    def __init__(self, charsmap: bytes):
        trie_end = 4 + int.from_bytes(charsmap[:4], "little")
        self._cells = np.frombuffer(charsmap[4:trie_end], "<u4")
        self._replacements = charsmap[trie_end:]

    def rewrite(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Apply the replacement rules using leftmost-longest matching."""
        starts, ends, replacement_offsets = self._matches(data, offsets)
        unique_offsets, replacement_idx = np.unique(
            replacement_offsets, return_inverse=True
        )
        replacements = pa.array(
            [
                self._replacements[pos : self._replacements.index(0, pos)]
                for pos in unique_offsets
            ],
            pa.binary(),
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[np.concatenate((offsets, starts, ends))] = True
        segment_idx = lengths_to_offsets(is_boundary)
        segments = from_bytes(data, np.flatnonzero(is_boundary))
        take_idx = np.arange(len(segments))
        take_idx[segment_idx[starts]] = len(segments) + replacement_idx
        rewritten, rewritten_offsets = to_byte_buffer(
            pa.concat_arrays([segments, replacements]).take(take_idx)
        )
        return from_bytes(rewritten, rewritten_offsets[segment_idx[offsets]])

    def _matches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        match_ends = np.zeros(len(data), np.int32)
        replacement_offsets = np.zeros(len(data), np.int32)
        start = end = np.arange(len(data), dtype=np.int32)
        children = np.full(len(data), self._way(self._cells[0]))
        while len(start):
            state = children ^ data[end]
            matched = np.flatnonzero(self._cells[state] & 0x800000FF == data[end])
            start = start[matched]
            end = end[matched] + 1
            cell = self._cells[state[matched]]
            children = state[matched] ^ self._way(cell)
            is_final = cell & 0x100 > 0
            match_ends[start[is_final]] = end[is_final]
            replacement_offsets[start[is_final]] = (
                self._cells[children[is_final]] & 0x7FFFFFFF
            )
            active = ~is_boundary[end]
            start = start[active]
            end = end[active]
            children = children[active]
        starts, prev_end = [], 0
        for candidate in np.flatnonzero(match_ends).tolist():
            if candidate >= prev_end:
                starts.append(candidate)
                prev_end = match_ends[candidate]
        return (
            np.array(starts, np.int64),
            match_ends[starts],
            replacement_offsets[starts],
        )

    @staticmethod
    def _way(cell: np.ndarray) -> np.ndarray:
        return cell >> 10 << ((cell & 0x200) >> 6)
