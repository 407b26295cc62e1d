"""A bag-of-subwords toxicity classifier, based on Joulin et al., "Bag of Tricks for Efficient Text
Classification" (2016).

Each text is represented by the mean embedding of its words' character n-grams and classified by a linear softmax
layer. The embeddings and classifier are trained jointly. An unseen misspelling still shares most n-grams with
the intended word. A few insults make a whole text toxic, so training embeddings for all n-grams would mostly
fit noise. Only n-grams that a G-test associates with the label get an embedding; the rest stay zero.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, log, struct, when

from swapmeet.llm.arrays import (
    GOLDEN_RATIO,
    as_text,
    sizes_to_offsets,
    iter_chunks,
    flatten_code_points,
    to_list_array,
    run_starts,
)
from swapmeet.llm.descent import adam
from swapmeet.llm.frames import derive_columns, labelled_sample
from swapmeet.workspace import materialize, materialize_measured

SUBWORD_SIZES = range(3, 7)
_BUCKET_BITS = 22
# Critical value of the G statistic at p = 0.0001.
_MIN_EVIDENCE = 15.1
# Above this many nonzero feature values, the training data stays distributed and executors sum the gradients.
_MAX_DRIVER_SHARES = 10_000_000
_WORD_EDGE = ord(" ")
_ASCII_FOLDING = np.array(
    [point if chr(point).isalnum() else _WORD_EDGE for point in range(128)], np.uint32
)


class ToxicityModel(NamedTuple):
    """Model weights. ``vectors[i]`` embeds hash bucket ``subwords[i]``; ``softmax`` has shape (dimensions, labels)."""

    subwords: np.ndarray
    vectors: np.ndarray
    softmax: np.ndarray
    bias: np.ndarray


class _Bags(NamedTuple):
    """Sparse features. ``share[i]`` is the fraction of n-grams in text ``owner[i]`` that map to model subword ``subword[i]``."""

    owner: np.ndarray
    subword: np.ndarray
    share: np.ndarray
    n_texts: int


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    dimensions: int = 8,
    steps: int = 200,
) -> ToxicityModel:
    """Train the classifier on the full text of at most ``max_documents`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic``, 1 or 0; other values and null ids are ignored, and duplicate rows
    count once per occurrence. Every n-gram bucket that passes the G-test gets an embedding.
    With no examples, every text scores 0.25; with only one class, every text is assigned that class.
    """
    sample, (n_texts, n_toxic) = materialize_measured(
        labelled_sample(docs, labels, "toxic", max_documents),
        struct(count("*"), count_if(col("label") == 1)),
    )
    subwords, n_nonzero = _select_toxic_subwords(sample, n_texts, n_toxic)
    examples = derive_columns(
        sample,
        partial(_bag_columns, subwords),
        "subwords array<int>, shares array<float>",
    )
    if n_nonzero <= _MAX_DRIVER_SHARES:
        gradient_fn = partial(
            _gradients,
            *_parse_examples(examples.drop("text").toArrow().sort_by("doc_id")),
        )
    else:
        gradient_fn = partial(
            _distributed_gradients, materialize(examples.drop("text"))
        )
    return _train(
        subwords, gradient_fn, np.array([n_texts - n_toxic, n_toxic]), dimensions, steps
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score in [0, 1] based only on each row's text. Null or empty texts are scored by the bias alone."""

    def score_batch(texts: pa.Array) -> dict:
        return {
            "toxicity": _probabilities(
                model, _mean_embeddings(model, _build_bags(model.subwords, texts))
            )[:, 1]
        }

    return derive_columns(docs, score_batch, "toxicity double")


def _select_toxic_subwords(
    sample: DataFrame, n_texts: int, n_toxic: int
) -> tuple[np.ndarray, int]:
    """Return the sorted buckets that a G-test associates with toxicity, and their number of nonzero feature values."""
    if not 0 < n_toxic < n_texts:
        return np.zeros(0, np.int32), 0
    partial_counts = sample.select("text", "label").mapInArrow(
        _count_texts, "bucket int, clean int, toxic int"
    )
    counts = partial_counts.groupBy("bucket").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    pooled_rate = (col("clean") + col("toxic")) / n_texts
    g_statistic = 2 * sum(
        when(observed > 0, observed * log(observed / expected)).otherwise(0)
        for doc_freq, total in (
            (col("clean"), n_texts - n_toxic),
            (col("toxic"), n_toxic),
        )
        for observed, expected in (
            (doc_freq, total * pooled_rate),
            (total - doc_freq, total * (1 - pooled_rate)),
        )
    )
    candidates = counts.withColumn("evidence", g_statistic).filter(
        col("toxic") > n_toxic * pooled_rate
    )
    significant = candidates.filter(col("evidence") >= _MIN_EVIDENCE)
    selected = significant.select(
        "bucket", (col("clean") + col("toxic")).alias("holders")
    ).toArrow()
    return np.sort(selected["bucket"].to_numpy()), int(
        selected["holders"].to_numpy().sum()
    )


def _train(
    subwords: np.ndarray,
    gradient_fn: Callable,
    class_counts: np.ndarray,
    dimensions: int,
    steps: int,
) -> ToxicityModel:
    rng = np.random.default_rng(0)
    initial_weights = (
        np.zeros((len(subwords), dimensions)),
        rng.normal(size=(dimensions, 2)),
        np.log(class_counts + [3, 1]),
    )
    fitted_weights = adam(
        lambda *weights: gradient_fn(ToxicityModel(subwords, *weights)),
        initial_weights,
        steps,
        rate=0.3,
    )
    return ToxicityModel(subwords, *fitted_weights)


def _parse_examples(rows: pa.Table | pa.RecordBatch) -> tuple[_Bags, np.ndarray]:
    bags = _Bags(
        np.repeat(
            np.arange(len(rows)), pc.list_value_length(rows["subwords"]).to_numpy()
        ),
        pc.list_flatten(rows["subwords"]).to_numpy(),
        pc.list_flatten(rows["shares"]).to_numpy(),
        len(rows),
    )
    return bags, rows["label"].to_numpy()


def _gradients(
    bags: _Bags, labels: np.ndarray, model: ToxicityModel
) -> list[np.ndarray]:
    embeddings = _mean_embeddings(model, bags)
    n_subwords = len(model.subwords)
    errors = _probabilities(model, embeddings) - np.eye(2)[labels]
    subword_errors = [
        np.bincount(bags.subword, bags.share * error[bags.owner], n_subwords)
        for error in errors.T
    ]
    return [
        np.column_stack(subword_errors) @ model.softmax.T,
        embeddings.T @ errors,
        errors.sum(axis=0),
    ]


def _distributed_gradients(
    examples: DataFrame, model: ToxicityModel
) -> list[np.ndarray]:
    weights = model.vectors, model.softmax, model.bias
    offsets = sizes_to_offsets([param.size for param in weights])

    def sum_partition_gradients(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gradient = np.zeros(offsets[-1])
        for batch in batches:
            for columns in iter_chunks(batch.columns):
                bags, labels = _parse_examples(
                    pa.record_batch(columns, schema=batch.schema)
                )
                gradient += np.concatenate(_gradients(bags, labels, model), axis=None)
        yield pa.record_batch(
            {"cell": np.flatnonzero(gradient), "slope": gradient[gradient != 0]}
        )

    partial_sums = examples.mapInArrow(
        sum_partition_gradients, "cell long, slope double"
    )
    sparse_gradient = (
        partial_sums.groupBy("cell").agg(F.sum("slope").alias("slope")).toArrow()
    )
    dense_gradient = np.bincount(
        sparse_gradient["cell"].to_numpy(),
        sparse_gradient["slope"].to_numpy(),
        offsets[-1],
    )
    return [
        gradient.reshape(param.shape)
        for gradient, param in zip(np.split(dense_gradient, offsets[1:-1]), weights)
    ]


def _mean_embeddings(model: ToxicityModel, bags: _Bags) -> np.ndarray:
    sums = [
        np.bincount(bags.owner, bags.share * component[bags.subword], bags.n_texts)
        for component in model.vectors.T
    ]
    return np.column_stack(sums)


def _probabilities(model: ToxicityModel, embeddings: np.ndarray) -> np.ndarray:
    logits = embeddings @ model.softmax + model.bias
    return np.exp(logits - np.logaddexp(logits[:, :1], logits[:, 1:]))


def _hash_subwords(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield text indices and hash buckets for each n-gram size. Words are lowercased and include both boundary markers."""
    code_points, offsets = flatten_code_points(pc.utf8_lower(as_text(texts)))
    code_points = np.insert(
        np.where(code_points < 128, _ASCII_FOLDING[code_points & 127], code_points),
        offsets,
        _WORD_EDGE,
    )
    text_idx = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets) + 1)
    hashes = code_points * GOLDEN_RATIO
    within_word = np.ones(len(code_points), bool)
    for size in range(2, SUBWORD_SIZES.stop):
        hashes = (hashes[:-1] + code_points[size - 1 :]) * GOLDEN_RATIO
        within_word = within_word[:-1] & (
            size == 2 or code_points[size - 2 : -1] != _WORD_EDGE
        )
        if size in SUBWORD_SIZES:
            starts = np.flatnonzero(within_word)
            yield text_idx[starts], (
                hashes[starts] >> np.uint64(64 - _BUCKET_BITS)
            ).view(np.int64)


def _build_bags(subwords: np.ndarray, texts: pa.Array) -> _Bags:
    has_embedding = np.zeros(1 << _BUCKET_BITS, bool)
    has_embedding[subwords] = True
    ngram_totals = np.zeros(len(texts))
    pair_chunks = []
    for text_idx, buckets in _hash_subwords(texts):
        ngram_totals += np.diff(
            np.searchsorted(text_idx, np.arange(len(texts) + 1, dtype=np.int32))
        )
        in_vocab_idx = np.flatnonzero(has_embedding[buckets])
        pair_chunks.append(
            text_idx[in_vocab_idx].astype(np.int64) << _BUCKET_BITS
            | buckets[in_vocab_idx]
        )
    pairs, counts = np.unique(np.concatenate(pair_chunks), return_counts=True)
    text_idx, buckets = np.divmod(pairs, 1 << _BUCKET_BITS)
    return _Bags(
        text_idx,
        np.searchsorted(subwords, buckets),
        counts / ngram_totals[text_idx],
        len(texts),
    )


def _bag_columns(subwords: np.ndarray, texts: pa.Array) -> dict:
    bags = _build_bags(subwords, texts)
    offsets = sizes_to_offsets(np.bincount(bags.owner, minlength=len(texts)))
    return {
        "subwords": to_list_array(bags.subword, offsets),
        "shares": to_list_array(bags.share.astype(np.float32), offsets),
    }


def _count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the clean and toxic texts that contain each bucket within one partition."""
    counts = np.zeros((2, 1 << _BUCKET_BITS), np.int32)
    for batch in batches:
        for texts, labels in iter_chunks(batch.columns):
            pair_chunks = [
                text_idx.astype(np.int64) << _BUCKET_BITS | buckets
                for text_idx, buckets in _hash_subwords(texts)
            ]
            pairs = np.concatenate(pair_chunks)
            pairs.sort()
            pairs = pairs[run_starts(pairs)]
            flat_idx = labels.to_numpy()[
                pairs >> _BUCKET_BITS
            ] << _BUCKET_BITS | pairs & ((1 << _BUCKET_BITS) - 1)
            np.add.at(counts.ravel(), flat_idx, np.int32(1))
    seen_buckets = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {
            "bucket": seen_buckets.astype(np.int32),
            "clean": counts[0, seen_buckets],
            "toxic": counts[1, seen_buckets],
        }
    )
