"""SentencePiece normalisation, the first encoding stage: map characters, collapse spaces and mark word starts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from swapmeet.llm.arrays import as_text, flatten_bytes, unflatten_bytes

WORD_MARK = "▁"
# Bit fields of a 32-bit unit in the double-array trie that stores a model's character map.
_LABEL_BITS = 0x800000FF
_VALUE_BITS = 0x7FFFFFFF
_FINAL_BIT = 1 << 8
_LONG_OFFSET_BIT = 1 << 9
_OFFSET_SHIFT = 10


class CharacterMap:
    """A byte-level transducer that applies replacement rules, such as NFKC, using leftmost-longest matching.

    The arc from a state on a byte has index ``state ^ byte``, and exists only if its label equals that byte.
    """

    def __init__(self, precompiled: bytes):
        trie_end = 4 + int.from_bytes(precompiled[:4], "little")
        units = np.frombuffer(precompiled[4:trie_end], "<u4").astype(np.int64)
        replacement_bytes = precompiled[trie_end:]
        self._label = units & _LABEL_BITS
        self._target = np.arange(len(units)) ^ units >> _OFFSET_SHIFT << np.where(
            units & _LONG_OFFSET_BIT, 8, 0
        )
        self._replacements = pa.array(replacement_bytes.split(b"\0"), pa.large_binary())

        final_arcs = np.flatnonzero((self._label < 256) & (units & _FINAL_BIT > 0))
        replacement_ends = np.flatnonzero(
            np.frombuffer(replacement_bytes, np.uint8) == 0
        )
        self._output = np.full(len(units), -1)
        self._output[final_arcs] = np.searchsorted(
            replacement_ends, units[self._target[final_arcs]] & _VALUE_BITS
        )

    def apply(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        starts, ends, outputs = self._longest_matches(data, offsets)
        selected = _select_leftmost_matches(starts, ends)
        segment_offsets = np.unique(
            np.concatenate([offsets, starts[selected], ends[selected]])
        )
        segment_indices = np.arange(len(segment_offsets) - 1) + len(self._replacements)
        segment_indices[np.searchsorted(segment_offsets, starts[selected])] = outputs[
            selected
        ]
        new_data, new_offsets = flatten_bytes(
            pa.concat_arrays(
                [self._replacements, unflatten_bytes(data, segment_offsets)]
            ).take(segment_indices)
        )
        return as_text(
            unflatten_bytes(
                new_data, new_offsets[np.searchsorted(segment_offsets, offsets)]
            )
        )

    def _longest_matches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and replacement index of the longest match at each position where a rule matches."""
        is_text_end = np.zeros(len(data) + 1, bool)
        is_text_end[offsets] = True
        lengths, outputs = np.zeros((2, len(data)), np.int32)
        starts = np.arange(len(data))
        state = self._target[0]
        length = 0
        while len(starts):
            byte, length = data[starts + length], length + 1
            arc = state ^ byte
            has_arc = self._label[arc] == byte
            starts, arc = starts[has_arc], arc[has_arc]
            has_output = self._output[arc] >= 0
            lengths[starts[has_output]], outputs[starts[has_output]] = (
                length,
                self._output[arc[has_output]],
            )
            has_next_byte = ~is_text_end[starts + length]
            starts = starts[has_next_byte]
            state = self._target[arc[has_next_byte]]
        starts = np.flatnonzero(lengths)
        return starts, starts + lengths[starts], outputs[starts]


@dataclass(frozen=True)
class Normaliser:
    """Normalises text for encoding. Both spaces and ``WORD_MARK`` are represented as a single-byte space."""

    squeezes_spaces: bool
    adds_first_mark: bool
    character_map: CharacterMap | None = None

    def apply(self, texts: pa.Array) -> pa.Array:
        texts = as_text(texts)
        is_empty = pc.equal(texts, "")
        if self.character_map:
            texts = self.character_map.apply(texts)
        if self.squeezes_spaces:
            texts = pc.replace_substring_regex(pc.ascii_ltrim(texts, " "), "  +", " ")
        if self.adds_first_mark:
            texts = pc.if_else(
                is_empty, texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        texts = pc.replace_substring(texts, WORD_MARK, " ")
        return pc.ascii_rtrim(texts, " ") if self.squeezes_spaces else texts

    def invert(self, texts: pa.Array) -> pa.Array:
        """Strip the dummy prefix. Replaced characters and collapsed spaces cannot be restored."""
        if not self.adds_first_mark:
            return texts
        return pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
        )


def _select_leftmost_matches(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the non-overlapping matches that a left-to-right scan selects.

    A match is selected if no earlier match overlaps it, or if it is the first one after a selected match ends.
    """
    selected = np.ones(len(starts) + 1, bool)
    selected[1:-1] = starts[1:] >= np.maximum.accumulate(ends)[:-1]
    next_match = np.searchsorted(starts, ends)
    frontier = np.flatnonzero(selected[:-1])
    while len(frontier):
        frontier = next_match[frontier]
        frontier = frontier[~selected[frontier]]
        selected[frontier] = True
    return selected[:-1]
