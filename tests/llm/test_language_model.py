import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from swapmeet.llm import contexts, exchange, language_model, queries
from swapmeet.llm.language_model import (
    ClassModel,
    hash_endings,
    fit_class_model,
    score_texts,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_split,
    lower_ascii,
    generate_prose,
    table,
)

END_TOKEN = " "


def tokens_of(text: str | None) -> list[str]:
    return [*ascii_split(lower_ascii(text)), END_TOKEN]


def get_word_classes(model: ClassModel, words: list[str]) -> list[int]:
    vocab_classes = dict(model.vocabulary.select("word", "word_class").collect())
    suffix_classes = model.ending_classes[
        hash_endings(pa.array(words), len(model.ending_classes))
    ]
    return [
        vocab_classes.get(word, fallback)
        for word, fallback in zip(words, suffix_classes)
    ]


def reference_scores(
    train_texts: list, texts: list, word_classes: dict, n_classes: int
):
    counts = Counter(token for text in train_texts for token in tokens_of(text))
    bigrams = Counter(
        pair
        for text in train_texts
        for pair in pairwise(map(word_classes.get, [END_TOKEN, *tokens_of(text)]))
    )
    class_sizes = Counter(map(word_classes.get, counts.elements()))
    type_counts = Counter(map(word_classes.get, counts))
    total = counts.total()

    def probability(prev_token: str, token: str) -> float:
        source = word_classes[prev_token]
        target = word_classes[token]
        emission_prob = (
            counts[token] - 0.5 if token in counts else 0.5 * type_counts[target] + 1
        ) / (class_sizes[target] + 1)
        return (
            (bigrams[source, target] + 0.1)
            / (class_sizes[source] + 0.1 * n_classes)
            * (1 if token == END_TOKEN else emission_prob)
        )

    for tokens in map(tokens_of, texts):
        yield (
            len(tokens),
            sum(token in counts for token in tokens),
            sum(
                math.log10(probability(*pair))
                for pair in pairwise([END_TOKEN, *tokens])
            ),
            sum(
                math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
                for token in tokens
            ),
        )


def test_scores_match_reference_given_same_classes(spark):
    rng = random.Random(1)
    train_texts = (
        [generate_prose(rng) for _ in range(40)] + EDGE_CASE_TEXTS + ["z" * 5000] * 2
    )
    rows = list(
        enumerate([*train_texts, generate_prose(rng), generate_prose(rng, 2000)])
    )
    rows += [rows[0], rows[0], (1, "same id, other text"), (None, train_texts[2])]
    model = fit_class_model(
        table(spark, enumerate(train_texts)), n_classes=6, n_endings=8
    )
    words = sorted({token for _, text in rows for token in tokens_of(text)})
    word_classes = dict(zip(words, get_word_classes(model, words))) | {END_TOKEN: 0}

    scores = reference_scores(train_texts, [text for _, text in rows], word_classes, 6)
    expected = sorted(
        ((doc_id, *doc_scores) for (doc_id, _), doc_scores in zip(rows, scores)),
        key=lambda row: str(row[:2]),
    )
    actual = sorted(
        score_texts(table(spark, rows), model, words_in_tasks=50).collect(),
        key=lambda row: str(row[:2]),
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3:5] for row in actual] == [
        pytest.approx(row[3:], rel=1e-9) for row in expected
    ]
    assert model.n_tokens == sum(len(tokens_of(text)) for text in train_texts)


def test_exchange_clustering_recovers_parts_of_speech(spark):
    rng = random.Random(2)
    words_by_pos = [[f"{stem}{i}" for i in range(6)] for stem in ("the", "cat", "sees")]
    texts = [
        " ".join(rng.choice(words_by_pos[pos]) for pos in (0, 1, 2, 0, 1))
        for _ in range(400)
    ]
    model = fit_class_model(table(spark, enumerate(texts)), n_classes=4)
    classes = [set(get_word_classes(model, words)) for words in words_by_pos]
    assert sorted(map(sorted, classes)) == [[1], [2], [3]]


def test_rare_words_with_same_suffix_are_clustered_by_context(spark):
    nouns, verbs = ([f"{stem}{i}ing" for i in range(3000)] for stem in ("cat", "see"))
    texts = [f"the {noun} will {verb}" for noun, verb in zip(nouns, verbs)]
    model = fit_class_model(
        table(spark, enumerate(texts)), n_classes=12, block_tokens=4000
    )
    assert not set(get_word_classes(model, nouns)) & set(get_word_classes(model, verbs))

    words = ["the", "will", *nouns, *verbs]
    word_classes = dict(zip(words, get_word_classes(model, words))) | {END_TOKEN: 0}
    bigrams = Counter(
        pair
        for text in texts
        for pair in pairwise(map(word_classes.get, [END_TOKEN, *tokens_of(text)]))
    )
    assert {
        pair: model.class_bigrams[pair] for pair in zip(*model.class_bigrams.nonzero())
    } == bigrams


def test_converges_to_local_optimum_despite_rollbacks(spark, monkeypatch):
    original_step, rolled_back = exchange._step, []

    def force_multi_block_rollback(contexts, classes, counts, blocks):
        if len(blocks) == 1:
            return original_step(contexts, classes, counts, blocks)
        rolled_back.append(blocks)
        return None, np.full_like(counts, counts.mean())

    monkeypatch.setattr(exchange, "_step", force_multi_block_rollback)
    rng = random.Random(3)
    texts = [
        " ".join(
            f"{stem}{rng.randrange(5)}" for stem in rng.choice(["abcab", "abbc", "dab"])
        )
        for _ in range(60)
    ]
    model = fit_class_model(
        table(spark, enumerate(texts)), n_classes=5, tolerance=0, block_tokens=100
    )
    words = sorted({word for text in texts for word in text.split()})
    fitted_classes = dict(zip(words, get_word_classes(model, words))) | {END_TOKEN: 0}

    def log_likelihood(word_classes: dict) -> float:
        sequence = [
            0,
            *(word_classes[token] for text in texts for token in tokens_of(text)),
        ]
        bigrams = Counter(pairwise(sequence))
        class_sizes = Counter(sequence[1:])
        return sum(
            n * math.log(n / class_sizes[source] / class_sizes[target])
            for (source, target), n in bigrams.items()
        )

    best = max(
        log_likelihood(fitted_classes | {word: class_id})
        for word in words
        for class_id in range(1, 5)
    )
    assert rolled_back and best == pytest.approx(
        log_likelihood(fitted_classes), abs=1e-5
    )


def build_single_block(
    token_ids: np.ndarray, n_classes: int
) -> tuple[np.ndarray, contexts.Contexts, np.ndarray]:
    """Return the class bigram counts, contexts and initial classes for a sequence of positive token IDs."""
    keys, indices = np.unique([0, *token_ids, 0], return_inverse=True)
    partial_counts = pa.Table.from_batches(
        [contexts.partition_bigrams(keys, indices, keys, 1)]
    )
    row = contexts.merge_partial_counts(partial_counts, keys, 1)
    classes = exchange._decode_class_messages(
        exchange._start(row, n_classes), n_classes
    )
    counts = np.zeros((n_classes, n_classes))
    np.add.at(counts, (classes[indices[:-1]], classes[indices[1:]]), 1)
    return counts, contexts.Contexts.of(row), classes


def test_pruning_skips_full_gain_computation_for_most_words(monkeypatch):
    original_gains, evaluated = exchange._gains, []

    def spy_gains(counts, sources, neighbour_counts, self_loops):
        evaluated.extend(sources)
        return original_gains(counts, sources, neighbour_counts, self_loops)

    monkeypatch.setattr(exchange, "_gains", spy_gains)
    token_ids = (
        np.random.default_rng(6).zipf(1.4, 400_000) % 10**6 * 7
        + np.arange(400_000) % 7
        + 1
    )
    counts, block_contexts, classes = build_single_block(token_ids, 8)
    initial_classes = classes.copy()
    exchange._exchange_words(counts, 0, block_contexts, classes)
    assert (classes != initial_classes).sum() > len(block_contexts.keys) / 2
    assert len(evaluated) < len(block_contexts.keys) / 10


@pytest.mark.parametrize("n_tokens", [0, 3, 60, 30_000])
@pytest.mark.parametrize("n_classes", [2, 3, 8, 9, 64, 129])
def test_upper_bound_pruning_matches_exhaustive_search(
    monkeypatch, n_classes, n_tokens
):
    original_best_classes = exchange._best_classes
    checked = []

    def check_best_classes(counts, sources, neighbour_counts, self_loops, tokens):
        actual = original_best_classes(
            counts, sources, neighbour_counts, self_loops, tokens
        )
        gains = exchange._gains(counts, sources, neighbour_counts, self_loops)
        assert (
            exchange._gain_upper_bounds(counts, neighbour_counts, self_loops, tokens)
            >= gains - 1e-8
        ).all()
        gains[np.arange(len(sources)), sources] += exchange._MIN_GAIN
        assert (
            actual.tolist()
            == np.where(sources == 0, 0, gains[:, 1:].argmax(axis=1) + 1).tolist()
        )
        checked.extend(sources)
        return actual

    monkeypatch.setattr(exchange, "_best_classes", check_best_classes)
    rng = np.random.default_rng(7)
    counts, block_contexts, classes = build_single_block(
        np.repeat(rng.zipf(1.3, n_tokens), rng.choice([1, 1, 1, 3], n_tokens)),
        n_classes,
    )
    exchange._exchange_words(counts, 0, block_contexts, classes)
    assert len(checked) >= len(block_contexts.keys)


def test_integer_packing_round_trips_for_all_bit_widths():
    arrays = [[], *([0, (1 << bits) - 1, 1 << bits >> 1] for bits in range(64))]
    packed = contexts._pack(*(np.array(values, np.int64) for values in arrays))
    assert [values.tolist() for values in contexts._unpack(pa.scalar(packed))] == arrays


def test_frequent_neighbours_are_partitioned_in_fewer_bytes_than_raw_keys(
    spark, monkeypatch
):
    sizes = []

    def measure_and_stop(partial_counts, *_):
        sizes.extend(len(row.packed) for row in partial_counts.collect())
        raise InterruptedError

    monkeypatch.setattr(language_model, "cluster_words", measure_and_stop)
    rng, n_tokens = random.Random(4), 50_000
    text = " ".join(f"word{rng.randrange(3000)}" for _ in range(n_tokens))
    with pytest.raises(InterruptedError):
        fit_class_model(table(spark, [(1, text)]), block_tokens=1000)
    assert 0 < sum(sizes) < 8 * n_tokens


@pytest.mark.parametrize("held_cells", [1, 10_000])
@pytest.mark.parametrize("n_common", [0, 20, 60])
def test_contexts_preserve_bigram_counts_regardless_of_common_words_and_buffer_size(
    monkeypatch, n_common, held_cells
):
    monkeypatch.setattr(contexts, "_HELD_CELLS", held_cells)
    rng = np.random.default_rng(5)
    keys = rng.integers(1, 1 << 63, 60)
    sequences = rng.choice(keys, (4, 200))
    common_keys = np.sort(keys[:n_common])
    batches = [
        contexts.partition_bigrams(*np.unique(seq, return_inverse=True), common_keys, 3)
        for seq in sequences
    ]
    partial_counts = pa.Table.from_batches(batches)
    actual = [{}, {}]
    for block in range(3):
        row = contexts.merge_partial_counts(
            partial_counts.filter(partial_counts["block"].to_numpy() == block),
            common_keys,
            3,
        )
        block_contexts = contexts.Contexts.of(row)
        referenced_keys = np.unique(
            [
                pair
                for seq in sequences
                for pair in pairwise(seq)
                if set(pair) & set(block_contexts.keys)
            ]
        )
        for word, neighbour, n in zip(
            np.repeat(block_contexts.keys, block_contexts.sizes),
            block_contexts.neighbours,
            block_contexts.counts,
        ):
            actual[neighbour & 1][word, referenced_keys[neighbour >> 1]] = n
    assert actual == [
        Counter(pair for seq in sequences for pair in pairwise(seq[::direction]))
        for direction in (1, -1)
    ]


def test_model_outperforms_unigram_baseline_on_held_out_texts(spark, data_root):
    held_out = queries.language_model_scores(spark, f"{data_root}/sf0.01").filter(
        "held_out"
    )
    score, base_score = held_out.groupBy().sum("score", "base_score").first()
    assert base_score < score < 0


def test_handles_untrained_model_column_name_collisions_and_empty_input(spark):
    model = fit_class_model(table(spark, []), n_classes=10)
    docs = table(
        spark, [(1, "a b", 5, 6)], "doc_id long, text string, score int, word int"
    )
    (row,) = score_texts(docs, model).collect()
    assert tuple(row) == pytest.approx((1, 3, 0, -3, 0, 10))
    assert score_texts(table(spark, []), model).collect() == []
