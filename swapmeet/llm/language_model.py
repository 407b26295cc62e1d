"""Score texts with a class-based bigram model (Brown et al., 1992).

``P(word | previous) = P(class | previous class) * P(word | class)``. Texts are split on ASCII whitespace, with
A-Z lowercased and one end token appended. Every word and bigram in the training texts is counted, and exchange
clustering assigns each word a class based on its own contexts. Only out-of-vocabulary (OOV) words are classified
by suffix: they get the class that has the most words in the same suffix bucket.

The vocabulary grows with the corpus, so it stays in a DataFrame. Tasks cache a bounded number of the most
frequent words, and the rest are looked up with a join.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    desc,
    from_json,
    get,
    inline,
    lag,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    when,
)

from swapmeet.llm.arrays import (
    TokenizedTexts,
    sizes_to_offsets,
    iter_chunks,
    hash_strings,
    batch_by_rows,
    to_list_array,
    split_words,
)
from swapmeet.llm.contexts import BOUNDARY, PACKED, partition_bigrams
from swapmeet.llm.exchange import cluster_words, release_shuffles
from swapmeet.llm.frames import derive_columns
from swapmeet.operators.joins import never_broadcast
from swapmeet.workspace import materialize, materialize_measured

# Absolute discount: subtracted from each word's count and reserved for the OOV words of its class.
DISCOUNT = 0.5
# Additive smoothing for the class bigram counts and the unigram baseline.
PSEUDO_COUNT = 0.1
_ENDING_BYTES = 3
_MAX_CACHED_WORD_BYTES = 64
_CHUNK_BYTES = 4 << 20
# A task flushes its partial counts once it has buffered this many words or bigrams.
_HELD_WORDS, _HELD_BIGRAMS = 600_000, 6_000_000
# A word is common if it accounts for more than 1 in N tokens, so there are fewer than N common words.
_COMMON_ONE_IN = 1 << 22
# Sentinel class for a word that is not in the task's cache.
_NOT_CACHED = -1
# Fields stored for each uncached token: the word, its position, the adjacent classes and its OOV fallback class.
_UNCACHED_WORD_FIELDS = {
    "word": "string",
    "position": "int",
    "before": "int",
    "after": "int",
    "by_ending": "int",
}


@dataclass(frozen=True)
class ClassModel:
    """``vocabulary`` has columns ``word, n, word_class``. The arrays are indexed by suffix bucket, class pair and class."""

    vocabulary: DataFrame
    ending_classes: np.ndarray
    class_bigrams: np.ndarray
    words_per_class: np.ndarray

    @property
    def n_tokens(self) -> int:
        return int(self.class_bigrams.sum())


def fit_class_model(
    docs: DataFrame,
    n_classes: int = 64,
    n_endings: int = 1024,
    tolerance: float = 1e-3,
    block_tokens: int = 1 << 20,
) -> ClassModel:
    """Fit the model on the ``text`` column. Duplicate rows count each time, and a null text is a single end token.

    Exchange clustering stops when a pass over all words improves the natural log likelihood by at most
    ``tolerance`` per token, which is roughly the relative reduction in training perplexity.
    Words are partitioned into blocks of about ``block_tokens`` tokens each.
    """
    if n_classes < 2 or n_endings < 1:
        raise ValueError(
            "the model needs at least two classes, one of them for the end, and one ending"
        )
    if not tolerance >= 0:
        raise ValueError("the tolerance must be zero or more")

    def compute_hashes(words: pa.Array) -> dict:
        return {"key": _hash_words(words), "ending": hash_endings(words, n_endings)}

    texts = docs.select("text")
    word_counts = (
        texts.mapInArrow(_count_words, "word string, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    hashed_words = derive_columns(
        word_counts, compute_hashes, "key long, ending int", ["word"], 1 << 26
    )
    words, n_tokens = materialize_measured(hashed_words, F.sum("n"))

    n_blocks = (n_tokens or 0) // block_tokens + 1
    is_common = col("n") > max((n_tokens or 0) // _COMMON_ONE_IN, 1)
    common = np.unique(
        words.filter(is_common).select("key").toArrow()["key"].to_numpy()
    )
    release_shuffles(docs.sparkSession)
    packed_bigrams = texts.mapInArrow(partial(_count_bigrams, common, n_blocks), PACKED)
    classes, class_bigrams = cluster_words(
        packed_bigrams, common, n_blocks, n_classes, tolerance
    )
    vocabulary = materialize(words.join(classes, "key").drop("key"))
    release_shuffles(docs.sparkSession)

    suffix_counts = vocabulary.groupBy("ending", "word_class").count().toArrow()
    type_counts = np.zeros((n_endings, n_classes))
    type_counts[
        suffix_counts["ending"].to_numpy(), suffix_counts["word_class"].to_numpy()
    ] = suffix_counts["count"].to_numpy()
    return ClassModel(
        vocabulary.drop("ending"),
        type_counts[:, 1:].argmax(axis=1) + 1,
        class_bigrams,
        type_counts.sum(axis=0),
    )


def hash_endings(words: pa.Array, n_endings: int) -> np.ndarray:
    """Hash each word's suffix into one of ``n_endings`` buckets."""
    suffixes = pc.binary_slice(words.cast(pa.binary()), -_ENDING_BYTES, 1 << 30)
    return (hash_strings(suffixes) % n_endings).astype(np.int64)


def score_texts(
    docs: DataFrame, model: ClassModel, words_in_tasks: int = 1 << 17
) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, score, perplexity, unigram_score`` for every row, regardless of its id.

    ``score`` is the text's log10 probability, treating the OOV words of a class as a single word.
    ``unigram_score`` is the same under an add-0.1 unigram baseline. ``n_known`` counts the tokens seen in
    training. A null or empty text is one end token, and an untrained model gives all classes equal probability.
    Other columns are ignored. ``words_in_tasks`` sets the word cache size and affects only performance.
    """
    scorer = _Scorer.of(model, _most_frequent(model.vocabulary, words_in_tasks))
    uncached_schema = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in _UNCACHED_WORD_FIELDS.items()
    )
    schema = f"n_tokens long, n_known long, score double, unigram_score double, {uncached_schema}"
    scored = derive_columns(
        docs.select("doc_id", "text"), scorer.score, schema, chunk_bytes=_CHUNK_BYTES
    )
    scored = materialize(
        scored.drop("text").withColumn("row", monotonically_increasing_id())
    )

    # Each uncached word adds its emission and incoming transition, plus its outgoing one unless the next word adds it.
    uncached = never_broadcast(
        scored.select("row", inline(arrays_zip(*_UNCACHED_WORD_FIELDS)))
    )
    resolved = uncached.join(model.vocabulary, "word", "left").withColumn(
        "own", coalesce("word_class", "by_ending")
    )
    word_class = col("own")
    prev_class = col("before")
    next_class = col("after")
    n_classes = len(scorer.steps)
    lagged_class = lag(word_class).over(Window.partitionBy("row").orderBy("position"))
    resolved = resolved.withColumn(
        "before", when(prev_class == _NOT_CACHED, lagged_class).otherwise(prev_class)
    )
    transitions = _array_literal(scorer.steps)
    outgoing_score = when(next_class == _NOT_CACHED, 0).otherwise(
        get(transitions, word_class * n_classes + next_class)
    )
    emission_score = log10(
        coalesce(
            col("n") - DISCOUNT, get(_array_literal(scorer.unseen_counts), word_class)
        )
    )
    metrics = {
        "n_known": count("n"),
        "score": F.sum(
            get(transitions, prev_class * n_classes + word_class)
            + emission_score
            + outgoing_score
        ),
        "unigram_score": F.sum(log10(col("n") / PSEUDO_COUNT + 1)),
    }
    uncached_metrics = resolved.groupBy("row").agg(
        *[metric.alias(f"rest_{name}") for name, metric in metrics.items()]
    )
    totals = [
        (col(name) + coalesce(f"rest_{name}", lit(0))).alias(name) for name in metrics
    ]
    doc_scores = scored.join(uncached_metrics, "row", "left").select(
        "doc_id", "n_tokens", *totals
    )
    return doc_scores.withColumn(
        "perplexity", F.pow(10, -col("score") / col("n_tokens"))
    )


@dataclass(frozen=True)
class _Scorer:
    """Bounded-size model state sent to tasks. ``steps[a, b]`` is ``log10(P(b | a) / token count of class b)``."""

    ending_classes: np.ndarray
    steps: np.ndarray
    unseen_counts: np.ndarray
    frequent: pa.RecordBatch
    n_ends: float
    unigram_total: float

    @staticmethod
    def of(model: ClassModel, frequent: pa.RecordBatch) -> "_Scorer":
        smoothed = model.class_bigrams + PSEUDO_COUNT
        class_counts = model.class_bigrams.sum(axis=0)
        transitions = np.log10(
            smoothed / smoothed.sum(axis=1, keepdims=True) / (class_counts + 1)
        )
        unseen_counts = DISCOUNT * model.words_per_class + 1
        n_types = model.words_per_class.sum() + (class_counts[BOUNDARY] > 0)
        unigram_total = model.n_tokens + PSEUDO_COUNT * (n_types + 1)
        return _Scorer(
            model.ending_classes,
            transitions,
            unseen_counts,
            frequent,
            class_counts[BOUNDARY],
            unigram_total,
        )

    def score(self, texts: pa.Array) -> dict:
        """Return partial metrics from the cached words, plus ``_UNCACHED_WORD_FIELDS`` lists for the other tokens."""
        token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        tokens = token_lists.flatten()
        nonempty = np.flatnonzero(pc.binary_length(tokens).to_numpy() > 0)
        text_indices = pc.list_parent_indices(token_lists).to_numpy()[nonempty]
        # All uncached words share a sentinel rank, one past the last cached word.
        ranks = (
            pc.index_in(tokens, self.frequent["word"])
            .fill_null(len(self.frequent))
            .to_numpy()[nonempty]
            .astype(int)
        )
        counts = np.append(self.frequent["n"].to_numpy(), 0)
        classes = np.append(self.frequent["word_class"].to_numpy(), _NOT_CACHED)
        emission_scores = np.log10(np.where(counts > 0, counts - DISCOUNT, 1))

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            return np.bincount(text_indices, word_values[ranks], len(texts))

        uncached = np.flatnonzero(ranks == len(self.frequent))
        n_tokens = np.bincount(text_indices, minlength=len(texts)) + 1
        n_cached = (
            n_tokens - 1 - np.bincount(text_indices[uncached], minlength=len(texts))
        )
        sequence = _with_boundaries(classes[ranks], text_indices, len(texts))
        is_cached = sequence != _NOT_CACHED
        transition_scores = np.add.reduceat(
            self.steps[sequence[:-1], sequence[1:]] * (is_cached[:-1] & is_cached[1:]),
            sizes_to_offsets(n_tokens)[:-1],
        )
        unigram_log_counts = sum_per_text(np.log10(counts + PSEUDO_COUNT)) + np.log10(
            self.n_ends + PSEUDO_COUNT
        )
        uncached_tokens = tokens.take(nonempty[uncached])
        positions = np.flatnonzero(~is_cached)
        fallback_classes = self.ending_classes[
            hash_endings(uncached_tokens, len(self.ending_classes))
        ]
        columns = (
            uncached_tokens,
            positions,
            sequence[positions - 1],
            sequence[positions + 1],
            fallback_classes,
        )
        return {
            "n_tokens": n_tokens,
            "n_known": n_cached + (self.n_ends > 0),
            "score": transition_scores
            + sum_per_text(emission_scores)
            + np.log10(self.n_ends + 1),
            "unigram_score": unigram_log_counts
            - n_tokens * np.log10(self.unigram_total),
            **{
                name: to_list_array(values, sizes_to_offsets(n_tokens - 1 - n_cached))
                for name, values in zip(_UNCACHED_WORD_FIELDS, columns)
            },
        }


def _array_literal(values: np.ndarray) -> Column:
    """Build a flat array literal. JSON encoding sends the values to the JVM in one call instead of one per element."""
    return from_json(lit(json.dumps(values.ravel().tolist())), "array<double>")


def _hash_words(words: pa.Array) -> np.ndarray:
    """Hash words to keys greater than ``BOUNDARY``. Colliding words share a class but keep separate counts."""
    return np.maximum(
        (hash_strings(words) >> np.uint64(1)).astype(np.int64), BOUNDARY + 1
    )


def _most_frequent(words: DataFrame, limit: int) -> pa.RecordBatch:
    """Collect the top ``limit`` words by count. Long words are skipped so that the size in bytes is also bounded."""
    short_words = words.filter(octet_length("word") <= _MAX_CACHED_WORD_BYTES)
    top_words = short_words.orderBy(desc("n"), "word").limit(limit).toArrow()
    return pa.record_batch(
        {name: top_words[name].combine_chunks() for name in top_words.column_names}
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.ascii_lower(texts))


def _with_boundaries(
    values: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return the per-token values with ``BOUNDARY`` inserted before the first text and after each text."""
    sequence = np.full(len(values) + n_texts + 1, BOUNDARY, values.dtype)
    sequence[np.arange(1, len(values) + 1) + text_indices] = values
    return sequence


def _text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    return (
        texts
        for batch in batches
        for (texts,) in iter_chunks(batch.columns, _CHUNK_BYTES)
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_chunk(texts: pa.Array) -> pa.RecordBatch:
        words = _tokenize(texts)
        counts = np.bincount(words.codes, minlength=len(words.vocabulary))
        return pa.record_batch({"word": words.vocabulary, "n": counts}).filter(
            counts > 0
        )

    for buffered in batch_by_rows(map(count_chunk, _text_chunks(batches)), _HELD_WORDS):
        partial_counts = pa.concat_batches(buffered)
        encoded = partial_counts["word"].dictionary_encode()
        totals = np.bincount(
            encoded.indices.to_numpy(), partial_counts["n"].to_numpy()
        ).astype(np.int64)
        yield pa.record_batch({"word": encoded.dictionary, "n": totals})


def _count_bigrams(
    common: np.ndarray, n_blocks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def encode_chunk(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the chunk's word keys, with ``BOUNDARY`` first, and its tokens as indices into those keys."""
        words = _tokenize(texts)
        is_nonempty = pc.binary_length(words.vocabulary).to_numpy() > 0
        sequence = _with_boundaries(
            np.cumsum(is_nonempty, dtype=np.int32).take(words.codes),
            words.owner,
            len(texts),
        )
        return (
            np.append(BOUNDARY, _hash_words(words.vocabulary)[is_nonempty]),
            sequence[1:],
        )

    # Halve the limit because each bigram is stored twice, once under each of its words.
    for buffered in batch_by_rows(
        map(encode_chunk, _text_chunks(batches)),
        _HELD_BIGRAMS // 2,
        lambda chunk: len(chunk[1]),
    ):
        vocabularies, sequences = zip(*buffered)
        keys, ranks = np.unique(np.concatenate(vocabularies), return_inverse=True)
        ranks = np.split(
            ranks.astype(np.int32),
            np.cumsum([len(vocabulary) for vocabulary in vocabularies[:-1]]),
        )
        sequence = np.concatenate(
            [[BOUNDARY], *map(np.take, ranks, sequences)], dtype=np.int32
        )
        yield partition_bigrams(keys, sequence, common, n_blocks)
    pa.default_memory_pool().release_unused()
