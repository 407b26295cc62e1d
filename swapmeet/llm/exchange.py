"""Distributed exchange clustering for a class bigram model (Martin, Liermann and Ney, 1998).

As in Uszkoreit and Brants (2008), each task reassigns its own words using a copy of the class bigram counts,
and the bigrams of the reassigned words are then recounted. Moves in different tasks can conflict, so each step
updates only a subset of the blocks. A step that lowers the likelihood is rolled back and retried in two halves.

Class assignments are stored as messages ``block, home, classes``: the classes that ``block`` needs for words owned
by block ``home``. Only that table is shuffled in a step. The contexts keep their partitioning, and the driver
holds only the counts.
"""

import gc
import logging
from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode

from swapmeet.llm.arrays import (
    sizes_to_offsets,
    flatten_bytes,
    unflatten_bytes,
    to_list_array,
    run_indices,
    run_starts,
)
from swapmeet.llm.contexts import BOUNDARY, PACKED, Contexts, merge_partial_counts
from swapmeet.workspace import new_scratch_path, materialize, scratch_scope

log = logging.getLogger(__name__)

_CLASSES = "block long, home long, classes binary"
_COUNTS = "counts array<double>"
_MIN_GAIN = 1e-6
# The rounding error in a gain is far below this fraction of ``N log N``, where ``N`` is the total token count.
_ROUNDING = 1e-13
# Limits for a scoring batch: the maximum word count and the approximate maximum fraction of all tokens.
_BATCH_WORDS, _BATCH_SHARE = 256, 1 / 256
# Extra partitions keep the cores busy. Beyond that, blocks share a task, since task overhead matches a block's work.
_PARTITIONS_PER_CORE, _BLOCKS_PER_PARTITION = 3, 8


def cluster_words(
    partial_counts: DataFrame,
    common_keys: np.ndarray,
    n_blocks: int,
    n_classes: int,
    tolerance: float,
) -> tuple[DataFrame, np.ndarray]:
    """Cluster words from ``partition_bigrams`` rows. Return ``key, word_class`` and the class bigram count matrix."""
    n_cores = min(partial_counts.sparkSession.sparkContext.defaultParallelism, n_blocks)
    n_partitions = max(
        _PARTITIONS_PER_CORE * n_cores, n_blocks // _BLOCKS_PER_PARTITION
    )
    per_block = partial_counts.repartition(n_partitions, "block").groupBy("block")
    merged = per_block.applyInArrow(
        lambda rows: merge_partial_counts(rows, common_keys, n_blocks), PACKED
    )
    contexts = (
        merged.repartition(n_partitions, "block")
        .sortWithinPartitions("block")
        .persist(StorageLevel.DISK_ONLY)
    )
    try:
        initial_classes = materialize(
            contexts.groupBy("block").applyInArrow(
                lambda row: _start(row, n_classes), _CLASSES
            )
        )
        classes, counts = _optimize_classes(
            contexts, initial_classes, n_blocks, n_classes, tolerance
        )
        return (
            materialize(
                _map_blocks(
                    contexts,
                    classes,
                    n_classes,
                    _to_word_class_table,
                    "key long, word_class int",
                )
            ),
            counts,
        )
    finally:
        contexts.unpersist()


def log_likelihood(counts: np.ndarray) -> float:
    """Return the class-dependent part of the training log likelihood."""
    return _x_log_x(counts).sum() - 2 * _x_log_x(counts.sum(axis=1)).sum()


def release_shuffles(spark: SparkSession) -> None:
    """Trigger driver garbage collection, which Spark requires to clean up the shuffle files of finished jobs."""
    gc.collect()
    spark._jvm.System.gc()


def _optimize_classes(
    contexts: DataFrame,
    classes: DataFrame,
    n_blocks: int,
    n_classes: int,
    tolerance: float,
) -> tuple[DataFrame, np.ndarray]:
    """Iterate until a full sweep gains at most ``tolerance`` per token. Only the last sweep's classes stay on disk."""
    spark = contexts.sparkSession
    counts = _count_class_bigrams(contexts, classes, n_classes)
    groups = [range(start, n_blocks, 2) for start in range(min(n_blocks, 2))]
    checkpoint_path = new_scratch_path(spark, "classes")
    while True:
        prev_likelihood = log_likelihood(counts)
        with scratch_scope(spark):
            classes, counts, groups = _sweep(contexts, classes, counts, groups)
            classes.write.mode("overwrite").parquet(checkpoint_path)
        classes = spark.read.schema(_CLASSES).parquet(checkpoint_path)
        release_shuffles(spark)
        gain = (log_likelihood(counts) - prev_likelihood) / max(counts.sum(), 1)
        log.info(
            "a sweep of %d kept steps raised the log likelihood by %.5f per token",
            len(groups),
            gain,
        )
        if gain <= tolerance:
            return classes, counts


def _sweep(
    contexts: DataFrame, classes: DataFrame, counts: np.ndarray, groups: list[range]
) -> tuple[DataFrame, np.ndarray, list[range]]:
    """Update each block group, splitting and retrying rejected ones. Return the classes, counts and final groups."""
    pending, accepted = list(groups), []
    while pending:
        blocks = pending.pop(0)
        new_classes, new_counts = _step(contexts, classes, counts, blocks)
        # A block updated on its own uses exact counts, so it cannot lower the likelihood.
        if len(blocks) == 1 or log_likelihood(new_counts) >= log_likelihood(counts):
            classes, counts = new_classes, new_counts
            accepted.append(blocks)
        else:
            pending += [blocks[::2], blocks[1::2]]
    return classes, counts, accepted


def _step(
    contexts: DataFrame, classes: DataFrame, counts: np.ndarray, blocks: range
) -> tuple[DataFrame, np.ndarray]:
    """Run one exchange pass over the words in ``blocks`` and return the updated classes and counts."""
    n_classes = len(counts)
    is_active, is_from_active = (
        col(name) % blocks.step == blocks.start for name in ("block", "home")
    )
    updates = _map_blocks(
        contexts.filter(is_active),
        classes.filter(is_active),
        n_classes,
        partial(_exchange_words, counts),
        _CLASSES,
    )
    new_classes = materialize(updates.union(classes.filter(~is_from_active)))

    def compute_block_delta(row: pa.Table, messages: pa.Table) -> pa.Table:
        own = Contexts.of(row)
        old, new = (
            _decode_class_messages(
                messages.filter(pc.equal(messages["is_new"], is_new)), n_classes
            )
            for is_new in (False, True)
        )
        moved_words = np.flatnonzero(old[own.places] != new[own.places])
        return _counts_to_row(
            _count_delta(
                own, sizes_to_offsets(own.sizes), moved_words, old, new, n_classes
            )
        )

    old_and_new = (
        classes.withColumn("is_new", lit(False))
        .union(new_classes.withColumn("is_new", lit(True)))
        .filter(is_active)
    )
    deltas = (
        contexts.filter(is_active)
        .groupBy("block")
        .cogroup(old_and_new.groupBy("block"))
        .applyInArrow(compute_block_delta, _COUNTS)
    )
    return new_classes, counts + _sum_counts(deltas, n_classes)


def _map_blocks(
    contexts: DataFrame, classes: DataFrame, n_classes: int, func: Callable, schema: str
) -> DataFrame:
    """Apply ``func`` to each block, passing its id, its contexts and the class at each local index."""

    def apply_to_block(row: pa.Table, messages: pa.Table) -> pa.Table:
        return func(
            row["block"][0].as_py(),
            Contexts.of(row),
            _decode_class_messages(messages, n_classes),
        )

    return (
        contexts.groupBy("block")
        .cogroup(classes.groupBy("block"))
        .applyInArrow(apply_to_block, schema)
    )


def _decode_class_messages(messages: pa.Table, n_classes: int) -> np.ndarray:
    """Return the class at each local index, in the smallest dtype that can index all class pairs on both sides."""
    data, _ = flatten_bytes(
        messages["classes"].take(pc.sort_indices(messages["home"])).combine_chunks()
    )
    return data.view(np.min_scalar_type(n_classes)).astype(
        np.min_scalar_type(-2 * n_classes**2)
    )


def _start(row: pa.Table, n_classes: int) -> pa.Table:
    block = row["block"][0].as_py()
    own = Contexts.of(row)
    assignments = np.zeros(own.places.max() + 1, np.int64)
    round_robin = (np.arange(len(own.keys)) + block) % (n_classes - 1) + 1
    assignments[own.places] = np.where(own.keys == BOUNDARY, BOUNDARY, round_robin)
    return _encode_class_messages(block, own, assignments, n_classes)


def _encode_class_messages(
    block: int, own: Contexts, known: np.ndarray, n_classes: int
) -> pa.Table:
    outgoing = known.take(own.told).astype(np.min_scalar_type(n_classes))
    dest_blocks = np.flatnonzero(own.told_sizes)
    payloads = unflatten_bytes(
        outgoing.view(np.uint8),
        sizes_to_offsets(own.told_sizes[dest_blocks]) * outgoing.itemsize,
    )
    return pa.table(
        {
            "block": dest_blocks,
            "home": np.full(len(dest_blocks), block),
            "classes": payloads.cast(pa.binary()),
        }
    )


def _to_word_class_table(block: int, own: Contexts, known: np.ndarray) -> pa.Table:
    return pa.table({"key": own.keys, "word_class": known[own.places].astype(np.int32)})


def _count_class_bigrams(
    contexts: DataFrame, classes: DataFrame, n_classes: int
) -> np.ndarray:
    def count_block_bigrams(block: int, own: Contexts, known: np.ndarray) -> pa.Table:
        context_idx = np.column_stack([known, known + n_classes**2]).ravel()
        cells = (
            np.repeat(known[own.places] * n_classes, own.sizes)
            + context_idx[own.neighbours]
        )
        return _counts_to_row(np.bincount(cells, own.counts)[: n_classes**2])

    return _sum_counts(
        _map_blocks(contexts, classes, n_classes, count_block_bigrams, _COUNTS),
        n_classes,
    )


def _counts_to_row(counts: np.ndarray) -> pa.Table:
    return pa.table(
        {
            "counts": to_list_array(
                counts.ravel().astype(float), sizes_to_offsets([counts.size])
            )
        }
    )


def _sum_counts(partial_counts: DataFrame, n_classes: int) -> np.ndarray:
    nonzero_cells = partial_counts.select(
        posexplode("counts").alias("cell", "n")
    ).filter(col("n") != 0)
    cell_totals = nonzero_cells.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.bincount(
        cell_totals["cell"].to_numpy(), cell_totals["n"].to_numpy(), n_classes**2
    )
    return counts.reshape(n_classes, n_classes).astype(float)


def _exchange_words(
    counts: np.ndarray, block: int, own: Contexts, known: np.ndarray
) -> pa.Table:
    """Move each word in a block to its highest-gain class. Halve and retry batches with no net likelihood gain."""
    n_classes = len(counts)
    offsets = sizes_to_offsets(own.sizes)
    tokens = np.add.reduceat(own.counts, offsets[:-1], dtype=np.int64) / 2
    token_shares = tokens / counts.sum()
    batch_starts = run_starts(
        np.cumsum(np.maximum(token_shares / _BATCH_SHARE, 1 / _BATCH_WORDS)).astype(
            np.int64
        )
    )
    pending = list(pairwise([*batch_starts, len(token_shares)]))[::-1]
    self_loop_idx = np.flatnonzero(
        own.neighbours == np.repeat(2 * own.places, own.sizes)
    )
    self_loop_counts = np.bincount(
        np.searchsorted(offsets, self_loop_idx, "right") - 1,
        own.counts[self_loop_idx],
        len(token_shares),
    )
    proposed = known.copy()
    likelihood = log_likelihood(counts)
    context_idx = np.column_stack([known, known + n_classes]).astype(
        np.min_scalar_type(2 * n_classes)
    )
    while pending:
        start, end = pending.pop()
        local_idx = own.places[start:end]
        entries = slice(offsets[start], offsets[end])
        loops = self_loop_counts[start:end]
        words = np.arange(len(local_idx))
        sources = known[local_idx].astype(np.int64)
        cells = np.repeat(
            words * 2 * n_classes, own.sizes[start:end]
        ) + context_idx.take(own.neighbours[entries])
        context_counts = np.bincount(
            cells, own.counts[entries], len(local_idx) * 2 * n_classes
        ).reshape(len(local_idx), -1)
        if loops.any():
            context_counts[words, context_idx[local_idx].T] -= loops
        targets = _best_classes(
            counts, sources, context_counts, loops, tokens[start:end]
        )
        if np.array_equal(targets, sources):
            continue

        proposed[local_idx] = targets
        new_counts = counts + _count_delta(
            own,
            offsets,
            start + np.flatnonzero(targets != sources),
            known,
            proposed,
            n_classes,
        )
        if (new_likelihood := log_likelihood(new_counts)) > likelihood:
            counts, likelihood = new_counts, new_likelihood
            known[local_idx], context_idx[local_idx] = targets, targets[:, None] + [
                0,
                n_classes,
            ]
        else:
            proposed[local_idx] = sources
            if len(local_idx) > 1:
                pending += [((start + end) // 2, end), (start, (start + end) // 2)]
    return _encode_class_messages(block, own, known, n_classes)


def _count_delta(
    own: Contexts,
    offsets: np.ndarray,
    moved_words: np.ndarray,
    old: np.ndarray,
    new: np.ndarray,
    n_classes: int,
) -> np.ndarray:
    """Return the contribution of a block's ``moved_words`` to the count delta from ``old`` to ``new`` classes."""
    local_idx = own.places[moved_words]
    sizes = own.sizes[moved_words]
    entries = run_indices(offsets[moved_words], sizes)
    neighbours = own.neighbours.take(entries)
    neighbour_idx = (neighbours >> 1).astype(np.int64)
    side_offset = (neighbours & 1) * n_classes
    old_context = old.take(neighbour_idx)
    new_context = new.take(neighbour_idx)
    # A bigram of two moved words is listed under both, so halve its weight to avoid double counting.
    weights = own.counts.take(entries) * np.where(old_context == new_context, 1, 0.5)

    def count_pairs(classes: np.ndarray, neighbour_classes: np.ndarray) -> np.ndarray:
        return np.bincount(
            np.repeat(classes * 2 * n_classes, sizes) + side_offset + neighbour_classes,
            weights,
            2 * n_classes**2,
        )

    delta = (
        count_pairs(new[local_idx], new_context)
        - count_pairs(old[local_idx], old_context)
    ).reshape(n_classes, 2, n_classes)
    return delta[:, 0] + delta[:, 1].T


def _best_classes(
    counts: np.ndarray,
    sources: np.ndarray,
    around: np.ndarray,
    loops: np.ndarray,
    tokens: np.ndarray,
) -> np.ndarray:
    """Return each word's highest-gain class, computing the full ``_gains`` only where the bounds are inconclusive.

    The class with the highest upper bound is optimal if its exact gain exceeds the upper bounds of all others.
    """
    words = np.arange(len(sources))
    upper_bounds = _gain_upper_bounds(counts, around, loops, tokens)
    upper_bounds[:, BOUNDARY] = -np.inf
    targets = upper_bounds.argmax(axis=1)
    upper_bounds[words, targets] = -np.inf
    thresholds = upper_bounds[words, upper_bounds.argmax(axis=1)] + (
        _MIN_GAIN + _ROUNDING * _x_log_x(counts.sum())
    )
    ambiguous = np.flatnonzero(
        _target_gains(targets, counts, sources, around, loops, tokens) <= thresholds
    )
    if len(ambiguous):
        gains = _gains(counts, sources[ambiguous], around[ambiguous], loops[ambiguous])
        gains[:, BOUNDARY] = -np.inf
        gains[np.arange(len(ambiguous)), sources[ambiguous]] += _MIN_GAIN
        targets[ambiguous] = gains.argmax(axis=1)
    return np.where(sources == BOUNDARY, BOUNDARY, targets)


def _gain_upper_bounds(
    counts: np.ndarray, around: np.ndarray, loops: np.ndarray, tokens: np.ndarray
) -> np.ndarray:
    """Compute upper bounds on all ``_gains`` with a single matrix multiplication.

    ``x log x`` is convex, so its per-token increase is highest for the batch's largest count and lowest for its
    smallest. Its derivative is concave, so that rate is at most the derivative at the midpoint.
    """
    n_classes = len(counts)
    max_counts = np.maximum(around.max(axis=0), 1)
    class_sizes = counts.sum(axis=1)
    slopes = np.concatenate([counts.T, counts])
    slopes += max_counts[:, None] / 2
    diagonal_midpoints = (
        counts.diagonal()
        + (max_counts[:n_classes] + max_counts[n_classes:] + loops.max()) / 2
    )
    np.fill_diagonal(slopes[:n_classes], diagonal_midpoints)
    np.fill_diagonal(slopes[n_classes:], diagonal_midpoints)
    np.log(slopes, out=slopes)
    # Apply the class size penalty once per side of a token, allowing for the word having just left that class.
    slopes += (
        1
        - _x_log_x_delta(np.maximum(class_sizes - tokens.max(), 0), tokens.min())
        / tokens.min()
    )
    upper_bounds = around @ slopes
    self_loop_idx = np.flatnonzero(loops)
    upper_bounds[self_loop_idx] += loops[self_loop_idx, None] * (
        2 * slopes.diagonal() - np.log(diagonal_midpoints) - 1
    )
    return upper_bounds


def _target_gains(
    targets: np.ndarray,
    counts: np.ndarray,
    sources: np.ndarray,
    around: np.ndarray,
    loops: np.ndarray,
    tokens: np.ndarray,
) -> np.ndarray:
    """Compute each word's ``_gains`` entry for its target class only."""
    n_classes = len(counts)
    words = np.arange(len(sources))
    is_unchanged = sources == targets
    word_idx, context_idx = _nonzero(around > 0)
    context_counts = around.take(word_idx * (2 * n_classes) + context_idx)
    target = targets[word_idx]
    is_left = context_idx >= n_classes
    neighbour_class = context_idx - is_left * n_classes
    right = around[words, targets]
    left = around[words, targets + n_classes]
    removed = np.where(
        is_unchanged[word_idx],
        context_counts,
        (neighbour_class == sources[word_idx])
        * np.where(is_left, right[word_idx], left[word_idx]),
    )
    cell_counts = (
        counts.take(
            np.where(
                is_left,
                neighbour_class * n_classes + target,
                target * n_classes + neighbour_class,
            )
        )
        - removed
    )
    off_diagonal_gain = np.bincount(
        word_idx,
        _x_log_x_delta(cell_counts, context_counts) * (neighbour_class != target),
        len(words),
    )
    intra_class = right + left + loops
    diagonal_gain = _x_log_x_delta(
        counts.diagonal()[targets] - is_unchanged * intra_class, intra_class
    )
    return (
        off_diagonal_gain
        + diagonal_gain
        - 2
        * _x_log_x_delta(counts.sum(axis=1)[targets] - is_unchanged * tokens, tokens)
    )


def _gains(
    counts: np.ndarray, sources: np.ndarray, around: np.ndarray, loops: np.ndarray
) -> np.ndarray:
    """Compute the likelihood gain of adding each word to each class, after removing only that word from its source.

    ``around`` holds each word's right neighbour counts by class, then its left ones, excluding self-loops.
    """
    n_words = len(sources)
    n_classes = len(counts)
    is_present = around > 0
    right = around[:, :n_classes]
    left = around[:, n_classes:]
    source_idx = (np.arange(n_words), sources)
    diagonal = counts.diagonal()
    class_sizes = counts.sum(axis=1)
    tokens = right.sum(axis=1) + loops
    stacked_counts, stacked_terms = (
        np.concatenate([matrix.T, matrix]) for matrix in (counts, _x_log_x(counts))
    )

    # Rare words share the same few small counts, so evaluate each distinct (count, context) pair only once.
    word_idx, context_idx = _nonzero(is_present)
    context_counts = around.take(word_idx * len(stacked_counts) + context_idx)
    unique_pairs, pair_idx = _factorize(
        context_counts.astype(np.int64) * len(stacked_counts) + context_idx
    )
    increments, pair_contexts = np.divmod(unique_pairs, len(stacked_counts))
    new_terms = stacked_counts.take(pair_contexts, axis=0)
    pair_gains = np.zeros((len(unique_pairs) + 1, n_classes))
    new_terms += increments.astype(float)[:, None]
    new_terms *= np.log(new_terms, out=pair_gains[:-1])
    np.subtract(
        new_terms, stacked_terms.take(pair_contexts, axis=0), out=pair_gains[:-1]
    )
    unique_totals, total_idx = _factorize(tokens.astype(np.int64))
    gains = (-2 * _x_log_x_delta(class_sizes, unique_totals[:, None])).take(
        total_idx, axis=0
    )

    # Add every word's first pair, then its second, and so on. Shorter lists are padded with the final all-zero row.
    pair_rank = (
        np.arange(len(word_idx)) - np.searchsorted(word_idx, source_idx[0])[word_idx]
    )
    padded_pair_idx = np.full(
        (pair_rank.max(initial=0) + 1, n_words), len(unique_pairs)
    )
    padded_pair_idx[pair_rank, word_idx] = pair_idx
    for rows in padded_pair_idx:
        gains += pair_gains.take(rows, axis=0)

    # Correct the cells where left and right contexts overlap, and those that still count the word in its source class.
    overlap = _nonzero(
        is_present[:, :n_classes] & is_present[:, n_classes:] | (loops > 0)[:, None]
    )
    cell_counts = diagonal[overlap[1]]
    gains[overlap] += _x_log_x_delta(
        cell_counts + right[overlap], left[overlap] + loops[overlap[0]]
    ) - _x_log_x_delta(cell_counts, left[overlap])
    is_left = context_idx >= n_classes
    source = sources[word_idx]
    neighbour_class = context_idx - is_left * n_classes
    source_cells = context_idx * n_classes + source
    cell_counts = stacked_counts.take(source_cells)
    added = np.where(is_left, right[source_idx][word_idx], left[source_idx][word_idx])
    affected = np.flatnonzero(added > 0)
    corrections = _x_log_x_delta(
        (cell_counts - context_counts)[affected], added[affected]
    ) - _x_log_x_delta(cell_counts[affected], added[affected])
    np.add.at(
        gains.ravel(),
        word_idx[affected] * n_classes + neighbour_class[affected],
        corrections,
    )

    off_diagonal_delta = np.bincount(
        word_idx,
        (_x_log_x(cell_counts - context_counts) - stacked_terms.take(source_cells))
        * (neighbour_class != source),
        n_words,
    )
    diagonal_delta = _x_log_x_delta(
        diagonal[sources], -(right[source_idx] + left[source_idx] + loops)
    )
    gains[source_idx] = (
        2 * _x_log_x_delta(class_sizes[sources], -tokens)
        - off_diagonal_delta
        - diagonal_delta
    )
    return gains


def _nonzero(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the same indices as ``np.nonzero``, which is several times slower on a matrix than on a flat array."""
    flat_idx = np.flatnonzero(mask)
    rows = flat_idx // mask.shape[1]
    return rows, flat_idx - rows * mask.shape[1]


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique values and their inverse indices, avoiding a sort when the values are small."""
    if values.max(initial=0) > 4 * len(values):
        return np.unique(values, return_inverse=True)
    is_present = np.bincount(values) > 0
    return np.flatnonzero(is_present), (np.cumsum(is_present) - 1)[values]


def _x_log_x_delta(counts: np.ndarray, delta: np.ndarray) -> np.ndarray:
    return _x_log_x(counts + delta) - _x_log_x(counts)


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
