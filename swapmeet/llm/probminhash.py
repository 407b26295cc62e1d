"""Weighted word shingles, probability Jaccard similarity, and ProbMinHash signatures that estimate it.

See Moulton and Jiang, "Maximally Consistent Sampling and the Jaccard Index of Probability
Distributions" (2018), and Ertl, "ProbMinHash" (2020).
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from swapmeet.llm.arrays import (
    GOLDEN_RATIO,
    as_text,
    sizes_to_offsets,
    hash_strings,
    hash_windows,
    to_list_array,
    mix64,
    split_words,
)

# Minimum fraction of bags that must contain a shingle to store it densely. Caps the matrix at 3x the bags' size.
_MIN_COLUMN_FILL = 1 / 3
_PRODUCT_CELLS = 1 << 19


class Bag(NamedTuple):
    """The distinct shingle hashes of a text in ascending order, and their weights."""

    shingles: np.ndarray
    weights: np.ndarray


def shingle_bags(texts: pa.Array, width: int) -> list[Bag]:
    """Build a bag of lowercase ``width``-word shingles for each text. Shorter texts are padded to one shingle.

    Each shingle has weight ``1 + floor(log2(count))``. With raw counts, a phrase repeated a few hundred
    times would dominate the bag and make unrelated texts that contain it look similar.
    """
    words = split_words(texts)
    word_counts = np.bincount(words.owner, minlength=len(texts))
    padded_counts = np.maximum(word_counts, width)
    padded_hashes = np.zeros(padded_counts.sum(), np.uint64)
    positions = (
        np.arange(len(words.codes))
        + sizes_to_offsets(padded_counts - word_counts)[words.owner]
    )
    padded_hashes[positions] = hash_strings(pc.utf8_lower(as_text(words.vocabulary)))[
        words.codes
    ]
    _, shingles = hash_windows(
        padded_hashes, np.repeat(np.arange(len(texts)), padded_counts), width
    )
    shingles_per_text = np.split(
        mix64(shingles), np.cumsum(padded_counts - width + 1)[:-1]
    )
    shingle_counts = (
        np.unique(text_shingles, return_counts=True)
        for text_shingles in shingles_per_text
    )
    return [
        Bag(distinct, 1 + np.log2(counts).astype(np.int32))
        for distinct, counts in shingle_counts
    ]


def signatures(bags: list[Bag], size: int) -> np.ndarray:
    """Compute a signature of ``size`` shingles per bag. Two bags match in a slot with probability equal to their similarity.

    Every shingle seeds a Poisson process whose rate is its weight. Each arrival is assigned to a random slot,
    and each slot keeps its earliest arrival. Sampling stops for a shingle once it cannot improve any slot of its bag,
    so a bag costs about ``len(bag) + size * log(size)`` arrivals instead of ``len(bag) * size``.
    """
    shingles = np.concatenate([bag.shingles for bag in bags])
    weights = np.concatenate([bag.weights for bag in bags])
    bag_idx = np.repeat(np.arange(len(bags)), [len(bag.shingles) for bag in bags])
    elapsed = np.zeros(len(shingles))
    min_times = np.full(len(bags) * size, np.inf)
    slot_shingles = np.zeros(len(bags) * size, np.uint64)
    n_draws = 0
    while len(shingles):
        draw_ids = np.arange(n_draws + 1, n_draws + n_draws // 2 + 2, dtype=np.uint64)
        random_bits = mix64(draw_ids[:, None] * GOLDEN_RATIO + shingles)
        intervals = -np.log(((random_bits >> np.uint64(32)) + 0.5) / 2**32)
        arrival_times = elapsed + np.cumsum(intervals, axis=0) / weights
        slots = bag_idx * size + (
            random_bits.astype(np.uint32).astype(np.int64) * size >> 32
        )
        np.minimum.at(min_times, slots.ravel(), arrival_times.ravel())
        is_earliest = arrival_times == min_times[slots]
        slot_shingles[slots[is_earliest]] = np.broadcast_to(
            shingles, is_earliest.shape
        )[is_earliest]
        active = arrival_times[-1] < min_times.reshape(-1, size).max(axis=1)[bag_idx]
        shingles = shingles[active]
        weights = weights[active]
        bag_idx = bag_idx[active]
        elapsed = arrival_times[-1][active]
        n_draws += len(draw_ids)
    return slot_shingles.reshape(-1, size)


def band_keys(signature_matrix: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature, together with its band index, to a signed key."""
    bands = signature_matrix.reshape(len(signature_matrix), n_bands, -1)
    keys = np.arange(n_bands, dtype=np.uint64)
    for row in range(bands.shape[2]):
        keys = mix64(keys + bands[:, :, row])
    return keys.view(np.int64)


def probability_jaccard(first: Bag, second: Bag) -> float:
    """Compute the sum over common shingles ``i`` of ``1 / sum_j max(x_j / x_i, y_j / y_i)``.

    This equals the standard Jaccard index when no shingle repeats. After sorting by ``x / y``, the maximum is the
    second term before ``i`` and the first term from ``i`` onward, so cumulative sums give all denominators.
    """
    positions = np.searchsorted(second.shingles, first.shingles).clip(
        max=len(second.shingles) - 1
    )
    is_common = second.shingles[positions] == first.shingles
    x = first.weights[is_common]
    y = second.weights[positions[is_common]]
    order = np.argsort(x / y, kind="stable")
    x, y = x[order], y[order]
    x_suffix_sum = first.weights.sum() - np.cumsum(x) + x
    y_prefix_sum = second.weights.sum() - y.sum() + np.cumsum(y) - y
    return float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y)))


def spanning_links(
    bags: list[Bag], class_ids: np.ndarray, query_indices: np.ndarray, threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield a minimal set of edges between classes that connects each query bag to all similar bags.

    If common shingles make up fractions ``p`` and ``q`` of two bags' weights, their similarity is at most
    ``1 / (1/p + 1/q - 1)``, with equality when no shingle repeats. Only candidates whose upper bound meets
    the threshold are verified.
    """
    index = _ShingleIndex(bags)
    class_ids = class_ids.copy()
    for query_idx, (p, q) in zip(
        query_indices, index.common_shares(query_indices), strict=True
    ):
        candidates = np.flatnonzero((p > 0) & (p * q >= threshold * (p + q - p * q)))
        while len(
            candidates := candidates[class_ids[candidates] != class_ids[query_idx]]
        ):
            candidate = candidates[0]
            candidates = candidates[1:]
            if probability_jaccard(bags[query_idx], bags[candidate]) >= threshold:
                yield class_ids[query_idx], class_ids[candidate]
                class_ids[class_ids == class_ids[candidate]] = class_ids[query_idx]


class _ShingleIndex:
    """Inverted index from shingles to bags: dense matrix columns for frequent shingles, posting lists for the rest."""

    def __init__(self, bags: list[Bag]):
        sizes = [len(bag.shingles) for bag in bags]
        self.bounds = sizes_to_offsets(sizes)
        self.owner = np.repeat(np.arange(len(bags)), sizes)
        self.shares = np.concatenate([bag.weights / bag.weights.sum() for bag in bags])
        shingles = np.concatenate([bag.shingles for bag in bags])
        _, self.codes, doc_freq = np.unique(
            shingles, return_inverse=True, return_counts=True
        )

        is_frequent = doc_freq >= _MIN_COLUMN_FILL * len(bags)
        dense_idx = np.flatnonzero(is_frequent[self.codes])
        sparse_idx = np.flatnonzero(~is_frequent[self.codes])
        self.matrix = np.zeros((len(bags), is_frequent.sum()))
        self.matrix[
            self.owner[dense_idx], sizes_to_offsets(is_frequent)[self.codes[dense_idx]]
        ] = self.shares[dense_idx]
        self.postings = to_list_array(
            sparse_idx[np.argsort(self.codes[sparse_idx])],
            sizes_to_offsets(doc_freq * ~is_frequent),
        )

    def common_shares(
        self, query_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield two arrays per query, indexed by bag: the query's and the bag's fraction of weight in common shingles."""
        n_bags = len(self.matrix)
        presence = np.sign(self.matrix)
        for block in np.array_split(
            query_indices, len(query_indices) * n_bags // _PRODUCT_CELLS + 1
        ):
            for query_idx, p, q in zip(
                block,
                self.matrix[block] @ presence.T,
                presence[block] @ self.matrix.T,
                strict=True,
            ):
                query_slice = slice(*self.bounds[query_idx : query_idx + 2])
                postings = self.postings.take(self.codes[query_slice])
                matches = postings.values.to_numpy()
                query_weights = np.repeat(
                    self.shares[query_slice], np.diff(postings.offsets)
                )
                sum_by_bag = partial(np.bincount, self.owner[matches], minlength=n_bags)
                yield p + sum_by_bag(query_weights), q + sum_by_bag(
                    self.shares[matches]
                )
