"""A SentencePiece model as a weighted finite-state transducer over the tropical semiring.

Three transducers are composed with the input. The first is in ``normaliser``. The *lexicon* is a trie that
maps code points to pieces, with a fallback arc for unknown code points. The *grammar* weights each piece
given the previous one. A unigram model needs no grammar, as each weight is the piece's negative log probability.
For a BPE model, the weight is 0 if two pieces can be adjacent in a BPE encoding and infinity otherwise, which
leaves exactly one finite path: the BPE encoding (Berglund, Martens and van der Merwe, "Constructing a BPE
Tokenization DFA", 2024). The grammar's arcs are computed lazily, since there is one per pair of pieces.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd

from swapmeet.llm.arrays import run_starts

_CODE_POINT_BITS = 21
_NARROW_LEVEL = 32


class Lattice(NamedTuple):
    """Arcs between input positions, each labelled with its output piece."""

    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray


class Lexicon:
    """A vocabulary trie. Arc ``i`` is keyed by its source state and code point and leads to state ``i + 1``."""

    def __init__(self, ids: dict[str, int], fallback: int):
        transitions, final_states = {}, {}
        for piece_text, piece_id in ids.items():
            state = 0
            for character in piece_text:
                state = transitions.setdefault(
                    state << _CODE_POINT_BITS | ord(character), len(transitions) + 1
                )
            final_states[state] = piece_id
        self.fallback = fallback
        self._arcs = pd.Index(list(transitions))
        self._output = np.array(
            [final_states.get(state, -1) for state in range(len(transitions) + 1)],
            np.int32,
        )

    def compose(self, code_points: np.ndarray, offsets: np.ndarray) -> Lattice:
        """Build the lattice of all piece matches in the strings delimited by ``offsets``, shortest pieces first."""
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[offsets] = True
        start = np.arange(len(code_points), dtype=np.int32)
        state = np.zeros(len(code_points), np.int64)
        arcs = []
        while len(start) or not arcs:
            end = start + len(arcs) + 1
            state = (
                self._arcs.get_indexer(state << _CODE_POINT_BITS | code_points[end - 1])
                + 1
            )
            piece = self._output[state]
            if not arcs:
                piece[piece < 0] = self.fallback
            matched = np.flatnonzero(piece >= 0)
            arcs.append((start[matched], end[matched], piece[matched]))
            active = np.flatnonzero((state > 0) & ~is_boundary[end])
            start, state = start[active], state[active]
        return Lattice(*map(np.concatenate, zip(*arcs)))


class MergeGrammar:
    """BPE adjacency constraints: two pieces can be adjacent if their merges all precede any cross-boundary merge.

    For each piece, stores the score of each merge that builds it, and its first and last symbol at that step.
    ``unreachable`` holds the few pieces, if any, that BPE does not produce even from their own text.
    """

    def __init__(self, ids: dict[str, int], scores: list[float]):
        self._size = len(scores)
        self._steps = max(map(len, ids))
        merges = {
            ids[piece_text[:split]] * self._size
            + ids[piece_text[split:]]: scores[piece_id]
            for piece_text, piece_id in ids.items()
            for split in range(1, len(piece_text))
            if piece_text[:split] in ids and piece_text[split:] in ids
        }
        self._merges = pd.Index(list(merges))
        self._merge_score = np.array([*merges.values(), -np.inf], np.float32)
        self._next_score = np.full(self._size * self._steps, -np.inf, np.float32)
        self._first = np.repeat(np.arange(self._size, dtype=np.int32), self._steps)
        self._last = self._first.copy()
        self.unreachable = {
            piece_text
            for piece_text in ids
            if not self._record_merges(piece_text, ids, scores)
        }

    def weights(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return 0 for each pair of pieces that can be adjacent, and infinity otherwise.

        Replays both pieces' merges by descending score, leftmost first on ties, until one would cross the boundary.
        """
        codes, pairs = pd.factorize(left_ids.astype(np.int64) * self._size + right_ids)
        weights = np.zeros(len(pairs))
        pending = np.arange(len(pairs))
        left, right = (piece * self._steps for piece in np.divmod(pairs, self._size))
        while len(pending):
            boundary_pair = (
                self._last[left].astype(np.int64) * self._size + self._first[right]
            )
            boundary_score = self._merge_score[self._merges.get_indexer(boundary_pair)]
            left_score = self._next_score[left]
            right_score = self._next_score[right]
            crosses_boundary = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            weights[pending[crosses_boundary]] = np.inf
            active = np.flatnonzero(
                ~crosses_boundary & (np.maximum(left_score, right_score) > -np.inf)
            )
            left_first = (left_score >= right_score)[active]
            pending = pending[active]
            left = left[active] + left_first
            right = right[active] + ~left_first
        return weights[codes]

    def _record_merges(
        self, piece_text: str, ids: dict[str, int], scores: list[float]
    ) -> bool:
        symbols = list(piece_text)
        step = ids[piece_text] * self._steps
        while len(symbols) > 1:
            merges = {
                i: scores[ids[a + b]]
                for i, (a, b) in enumerate(pairwise(symbols))
                if a + b in ids
            }
            if not merges:
                return False
            i = max(merges, key=merges.get)
            self._next_score[step], self._first[step], self._last[step] = (
                merges[i],
                ids[symbols[0]],
                ids[symbols[-1]],
            )
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
            step += 1
        return True


def shortest_path(
    lattice: Lattice,
    length: int,
    weights: np.ndarray,
    grammar: MergeGrammar | None,
    sentinel_id: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and piece of each arc on the minimum-weight path over ``length`` code points.

    Positions that no arc spans are cut points on every path, so the segments between them are solved together,
    one depth level at a time. One state per position suffices, as the grammar allows only one path to it.
    """
    span_deltas = np.bincount(lattice.start + 1, minlength=length + 1) - np.bincount(
        lattice.end, minlength=length + 1
    )
    is_cut = np.cumsum(span_deltas) == 0
    level = (
        lattice.end
        - np.maximum.accumulate(np.arange(length + 1, dtype=np.int32) * is_cut)[
            lattice.start
        ]
    )
    order = np.argsort(
        level.astype(np.min_scalar_type(level.max(initial=0))), kind="stable"
    )

    distance = np.full(length + 1, np.inf)
    last_piece = np.full(length + 1, sentinel_id, np.int32)
    distance[0], backpointers, cache = 0, np.zeros(length + 1, np.int32), {}
    for level_start, level_end in pairwise([*run_starts(level[order]), len(order)]):
        start, end, piece = (column[order[level_start:level_end]] for column in lattice)
        source = start * ~is_cut[start]
        path_cost = distance[source] + weights[piece]
        if grammar and level_start:
            path_cost += _grammar_weights(grammar, last_piece[source], piece, cache)
        np.minimum.at(distance, end, path_cost)
        best = np.flatnonzero(path_cost == distance[end])
        backpointers[end[best]], last_piece[end[best]] = start[best], piece[best]

    on_path = is_cut.copy()
    frontier = np.flatnonzero(is_cut)
    while len(frontier):
        frontier = backpointers[frontier]
        frontier = frontier[~is_cut[frontier]]
        on_path[frontier] = True
    boundaries = np.flatnonzero(on_path)
    return boundaries[:-1], last_piece[boundaries[1:]]


def _grammar_weights(
    grammar: MergeGrammar, left_ids: np.ndarray, right_ids: np.ndarray, cache: dict
) -> np.ndarray:
    """Compute grammar weights, caching small levels because a long run of one character repeats the same few."""
    if len(right_ids) > _NARROW_LEVEL:
        return grammar.weights(left_ids, right_ids)
    key = left_ids.tobytes() + right_ids.tobytes()
    if key not in cache:
        cache[key] = grammar.weights(left_ids, right_ids)
    return cache[key]
