"""Bigram contexts for all words, partitioned into blocks that a task loads one at a time.

Each word has a 63-bit key, and a block is a key range. Every bigram is stored under both of its words,
so a block can determine locally which other blocks need its class assignments, and in which order.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from swapmeet.llm.arrays import sizes_to_offsets, batch_by_rows, run_indices, run_starts

# Key and class of the document boundary token. No word may be assigned to this class.
BOUNDARY = 0
PACKED = "block long, packed binary"
# A *cell* packs a word (high bits) and a neighbour (this many low bits) into one integer.
_NEIGHBOUR_BITS = 32
_NEIGHBOUR_MASK = (1 << _NEIGHBOUR_BITS) - 1
# Merge a block's partial counts whenever this many unpacked cells are buffered.
_HELD_CELLS = 2_000_000


class Contexts(NamedTuple):
    """Bigram contexts for one block. A *local index* is a rank by key among its words and their neighbours.

    The block's words are sorted by descending frequency, with their ``keys``, local indices (``places``) and the
    ``sizes`` of their runs in ``neighbours`` and ``counts``. A neighbour is encoded as twice its local index, plus
    one if it precedes the word. ``told`` is the routing table: for each block ``b``, it has a run of
    ``told_sizes[b]`` local indices of the words whose classes must be sent to ``b``.
    """

    keys: np.ndarray
    places: np.ndarray
    sizes: np.ndarray
    neighbours: np.ndarray
    counts: np.ndarray
    told: np.ndarray
    told_sizes: np.ndarray

    @staticmethod
    def of(row: pa.Table) -> "Contexts":
        return Contexts(*_unpack(row["packed"][0]))


class _PartialCounts(NamedTuple):
    """One task's bigram counts for one block: runs of ``sizes`` neighbours for the ascending ``keys``.

    A common neighbour is encoded by its one-based rank among the common keys instead of a local index.
    Any other neighbour has rank 0, and its key is the next entry in ``rare``.
    """

    keys: np.ndarray
    sizes: np.ndarray
    rare: np.ndarray
    neighbours: np.ndarray
    counts: np.ndarray


def partition_bigrams(
    keys: np.ndarray, token_ids: np.ndarray, common_keys: np.ndarray, n_blocks: int
) -> pa.RecordBatch:
    """Count the bigrams in a sequence of indices into ascending ``keys``, and partition the counts by block.

    The ascending ``common_keys`` are shared by all tasks and affect only the serialized size.
    """
    bigrams = np.stack([token_ids[:-1], token_ids[1:]])
    cells = _encode_cells(bigrams, bigrams[::-1], np.array([[0], [1]])).ravel()
    cells.sort()
    offsets = np.searchsorted(cells, _encode_cells(np.arange(len(keys) + 1), 0, 0))
    ranks = np.searchsorted(common_keys, keys, "right")
    ranks[np.append(BOUNDARY, common_keys)[ranks] != keys] = 0
    block_offsets = np.searchsorted(
        _assign_blocks(keys, n_blocks), np.arange(n_blocks + 1)
    )
    payloads = {}
    for block, (start, end) in enumerate(pairwise(block_offsets)):
        if start < end:
            block_cells = cells[offsets[start] : offsets[end]]
            cell_starts = run_starts(block_cells)
            block_cells, counts = block_cells[cell_starts], np.diff(
                cell_starts, append=len(block_cells)
            )
            sizes = np.diff(
                np.searchsorted(cell_starts, offsets[start : end + 1] - offsets[start])
            )
            neighbour_idx = (block_cells & _NEIGHBOUR_MASK) >> 1
            neighbours = 2 * ranks[neighbour_idx] + (block_cells & 1)
            payloads[block] = _pack(
                *_PartialCounts(
                    keys[start:end],
                    sizes,
                    keys[neighbour_idx[neighbours < 2]],
                    neighbours,
                    counts,
                )
            )
    return pa.record_batch({"block": list(payloads), "packed": list(payloads.values())})


def merge_partial_counts(
    partial_counts: pa.Table, common_keys: np.ndarray, n_blocks: int
) -> pa.Table:
    """Merge a block's partial counts from ``partition_bigrams`` into a single packed ``Contexts`` row."""
    block = partial_counts["block"][0].as_py()
    seen_keys = cells = counts = np.zeros(0, np.int64)
    unpacked = (
        _PartialCounts(*_unpack(payload)) for payload in partial_counts["packed"]
    )
    for batch in batch_by_rows(unpacked, _HELD_CELLS, lambda piece: len(piece.counts)):
        piece = _PartialCounts(*map(np.concatenate, zip(*batch)))
        batch.clear()
        seen_keys, cells = _merge_cells(piece, common_keys, seen_keys, cells)
        cells, counts = _sum_by_cell(cells, np.concatenate([counts, piece.counts]))

    starts = run_starts(cells >> _NEIGHBOUR_BITS)
    order = np.argsort(-np.add.reduceat(counts, starts), kind="stable")
    starts, sizes = starts[order], np.diff(starts, append=len(cells))[order]
    local_idx = cells[starts] >> _NEIGHBOUR_BITS
    entries = run_indices(starts, sizes)
    neighbours = cells[entries] & _NEIGHBOUR_MASK
    counts = counts[entries]

    routes = _assign_blocks(seen_keys, n_blocks)[neighbours >> 1] * len(
        seen_keys
    ) + np.repeat(local_idx, sizes)
    routes = np.concatenate(
        [routes[run_starts(routes)], block * len(seen_keys) + local_idx]
    )
    dest_blocks, send_idx = np.divmod(_distinct(routes), len(seen_keys))
    merged = Contexts(
        seen_keys[local_idx],
        local_idx,
        sizes,
        neighbours,
        counts,
        send_idx,
        np.bincount(dest_blocks),
    )
    return pa.table({"block": [block], "packed": [_pack(*merged)]})


def _merge_cells(
    piece: _PartialCounts,
    common_keys: np.ndarray,
    seen_keys: np.ndarray,
    cells: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the union of ``seen_keys`` and the keys in ``piece``, and both sets of cells reindexed against it."""
    ranks = piece.neighbours >> 1
    used_common = np.flatnonzero(np.bincount(ranks)[1:])
    keys = [seen_keys, piece.keys, piece.rare, common_keys[used_common]]
    seen_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    remap, word_idx, rare_idx, common_idx = np.split(
        inverse, np.cumsum([len(group) for group in keys[:-1]])
    )
    rank_to_idx = np.zeros(len(common_keys) + 1, np.int64)
    rank_to_idx[used_common + 1] = common_idx
    neighbour_idx = rank_to_idx[ranks]
    neighbour_idx[ranks == 0] = rare_idx
    reindexed = _encode_cells(
        remap[cells >> _NEIGHBOUR_BITS],
        remap[(cells & _NEIGHBOUR_MASK) >> 1],
        cells & 1,
    )
    return seen_keys, np.concatenate(
        [
            reindexed,
            _encode_cells(
                np.repeat(word_idx, piece.sizes), neighbour_idx, piece.neighbours & 1
            ),
        ]
    )


def _sum_by_cell(
    cells: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    # The cells arrive in sorted runs, which a stable sort only has to merge.
    order = np.argsort(cells, kind="stable")
    cells = cells[order]
    prefix_sums = sizes_to_offsets(counts[order])
    starts = run_starts(cells)
    return cells[starts], np.diff(prefix_sums[starts], append=prefix_sums[-1])


def _encode_cells(
    word_idx: np.ndarray, neighbour_idx: np.ndarray | int, side: np.ndarray | int
) -> np.ndarray:
    cells = word_idx.astype(np.int64)
    cells <<= _NEIGHBOUR_BITS - 1
    cells |= neighbour_idx
    cells <<= 1
    cells |= side
    return cells


def _assign_blocks(keys: np.ndarray, n_blocks: int) -> np.ndarray:
    return (keys >> 32) * n_blocks >> 31


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_starts(values)]


def _pack(*arrays: np.ndarray) -> bytes:
    """Compress non-negative integer arrays, storing each in the fewest byte planes, least significant first."""
    shapes = [
        ((int(values.max(initial=0)).bit_length() + 7) // 8, len(values))
        for values in arrays
    ]
    planes = [
        plane
        for values, (width, _) in zip(arrays, shapes)
        for plane in _byte_planes(values)[:width]
    ]
    header = bytes([len(arrays)]) + np.array(shapes, "<u4").tobytes()
    return header + pa.compress(np.concatenate(planes), "zstd", asbytes=True)


def _unpack(packed: pa.Scalar) -> list[np.ndarray]:
    """Decode the output of ``_pack``. An array is int32 if all its values are below 2^24, and int64 otherwise."""
    data = packed.as_buffer()
    shapes = np.frombuffer(data, "<u4", 2 * data[0], 1).reshape(-1, 2)
    size = int(shapes.prod(axis=1).sum())
    raw = np.frombuffer(
        pa.decompress(data[1 + shapes.nbytes :], size, "zstd", asbytes=True), np.uint8
    )
    arrays = []
    for width, length in shapes.tolist():
        planes = raw[: width * length].reshape(width, length)
        raw = raw[width * length :]
        values = (
            planes[-1].astype(np.int32 if width < 4 else np.int64)
            if width
            else np.zeros(length, np.int32)
        )
        for plane in planes[-2::-1]:
            values <<= 8
            values |= plane
        arrays.append(values)
    return arrays


def _byte_planes(values: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(-1, 8).T
