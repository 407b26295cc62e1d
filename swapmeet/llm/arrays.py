"""Words and hashes of many texts at once, for use inside tasks."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
# What a row counts for besides its text, which bounds the rows of a chunk of tiny texts.
_ROW_BYTES = 1024
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """The words of some texts in reading order: word ``i`` is ``vocabulary[codes[i]]``, in text ``owner[i]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    owner: np.ndarray


def iter_chunks(
    columns: list[pa.Array], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[list[pa.Array]]:
    """Cut columns into runs of whole rows of about ``chunk_bytes``, with null strings made empty."""
    sizes = np.full(len(columns[0]), _ROW_BYTES)
    for column in columns:
        if _is_text(column):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
        elif pa.types.is_list(column.type):
            sizes += pc.list_value_length(column).fill_null(0).to_numpy()
    for start, end in pairwise(
        [*run_starts(np.cumsum(sizes) // chunk_bytes), len(sizes)]
    ):
        yield [
            column[start:end].fill_null("") if _is_text(column) else column[start:end]
            for column in columns
        ]


def batch_by_rows(
    parts: Iterator, rows: int, size: Callable[..., int] = len
) -> Iterator[list]:
    """Gather consecutive parts into lists of about so many rows."""
    pile, held = [], 0
    for part in parts:
        pile.append(part)
        held += size(part)
        if held >= rows:
            yield pile
            pile, held = [], 0
    if pile:
        yield pile


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split at ASCII white space."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    real = pc.binary_length(words).to_numpy() > 0
    coded = words.dictionary_encode()
    return TokenizedTexts(
        coded.dictionary,
        coded.indices.to_numpy()[real],
        pc.list_parent_indices(lists).to_numpy()[real],
    )


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings end to end, and the bounds between the strings."""
    if len(strings) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    binary = strings.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(binary) + 1, binary.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def unflatten_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The inverse of ``bytes_of``, as binary values."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def flatten_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all strings end to end, and the bounds between the strings."""
    texts = as_text(strings)
    points = np.frombuffer(
        flatten_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    return points, sizes_to_offsets(pc.utf8_length(texts).to_numpy())


def as_text(values: pa.Array) -> pa.Array:
    """Values as valid strings: bytes that are not UTF-8 become U+FFFD."""
    binary = values.cast(pa.large_binary())
    try:
        return binary.cast(pa.large_string())
    except pa.ArrowInvalid:
        return pa.array(
            [value.decode(errors="replace") for value in binary.to_pylist()],
            pa.large_string(),
        )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def run_indices(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indices of some runs, end to end."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, by the finalizer of SplitMix64."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string: the sum of a scrambled value for each byte at its position."""
    data, bounds = flatten_bytes(strings)
    position = np.arange(1, len(data) + 1) - np.repeat(bounds[:-1], np.diff(bounds))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(
        mix64((position << 8 | data).astype(np.uint64) * GOLDEN_RATIO), out=sums[1:]
    )
    return mix64(np.diff(sums[bounds]))


def hash_windows(
    hashes: np.ndarray, owner: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """The start and the hash of every run of ``width`` values that have one owner."""
    count = max(len(hashes) - width + 1, 0)
    combined = np.zeros(count, np.uint64)
    for step in range(width):
        combined *= GOLDEN_RATIO
        combined += hashes[step : step + count]
    starts = np.flatnonzero(owner[:count] == owner[width - 1 :])
    return starts, combined[starts]


def _is_text(column: pa.Array) -> bool:
    return pa.types.is_string(column.type) or pa.types.is_large_string(column.type)
