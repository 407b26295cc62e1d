import random
from collections import Counter
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from swapmeet.llm import near_duplicates
from swapmeet.llm.arrays import mix64
from swapmeet.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    near_duplicate_classes,
)
from swapmeet.llm.probminhash import (
    Bag,
    probability_jaccard,
    shingle_bags,
    signatures,
    spanning_links,
)
from tests.compare import to_multiset
from tests.llm.corpus import EDGE_CASE_TEXTS, ascii_split, generate_words, table


def shingles(text: str | None) -> Counter:
    words = ascii_split((text or "").lower())
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    return Counter({shingle: count.bit_length() for shingle, count in counts.items()})


def reference_similarity(x: Counter, y: Counter) -> float:
    weight_pairs = Counter((x[shingle], y[shingle]) for shingle in x | y)
    return sum(
        count
        / sum(n * max(x_j / x_i, y_j / y_i) for (x_j, y_j), n in weight_pairs.items())
        for (x_i, y_i), count in weight_pairs.items()
        if x_i and y_i
    )


def brute_force_clusters(texts: list[str | None]) -> dict[int, int]:
    bags, clusters = list(map(shingles, texts)), dict(enumerate(range(len(texts))))
    for a, b in combinations(clusters, 2):
        if (
            clusters[a] != clusters[b]
            and bags[a].keys() & bags[b].keys()
            and reference_similarity(bags[a], bags[b]) > 0.79999
        ):
            low, high = sorted((clusters[a], clusters[b]))
            clusters = {
                doc_id: low if cluster_id == high else cluster_id
                for doc_id, cluster_id in clusters.items()
            }
    return clusters


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> str:
    replacements = dict(
        zip(rng.sample(range(len(words)), n_edits), generate_words(rng, n_edits))
    )
    return " ".join(replacements.get(i, word) for i, word in enumerate(words))


def test_probability_jaccard_matches_reference():
    rng = random.Random(1)
    texts = [" ".join(rng.choices("aAb", k=rng.randint(0, 80))) for _ in range(30)]
    for (first, x), (second, y) in combinations(
        zip(texts, shingle_bags(pa.array(texts), 5)), 2
    ):
        assert probability_jaccard(x, y) == pytest.approx(
            reference_similarity(shingles(first), shingles(second))
        )


def test_repeated_phrase_does_not_make_unrelated_texts_similar():
    rng = random.Random(1)
    texts = [" ".join(generate_words(rng, 50)) + " buy now" * 1000 for _ in range(2)]
    assert probability_jaccard(*shingle_bags(pa.array(texts), 5)) < 0.3


@pytest.mark.parametrize("size", [2, 30, 50_000])
def test_signature_collision_rate_approximates_probability_jaccard(size):
    rng = np.random.default_rng(size)
    hashes = np.sort(mix64(np.arange(1, size + 1)))
    bags = [Bag(hashes, rng.integers(1, 30, size)) for _ in range(2)]
    first, second = signatures(bags, 4096)
    assert np.mean(first == second) == pytest.approx(
        probability_jaccard(*bags), abs=0.03
    )
    assert np.array_equal(signatures(bags[1:], 4096)[0], second)


@pytest.mark.parametrize("n_families", [1, 2, 6])
def test_spanning_links_match_brute_force_clusters_for_common_and_rare_shingles(
    n_families,
):
    rng = random.Random(n_families)
    bases = [
        generate_words(rng, 100) + generate_words(rng, 6) * 3 for _ in range(n_families)
    ]
    texts = [
        apply_random_edits(rng, rng.choice(bases), rng.randint(1, 4)) for _ in range(90)
    ]
    nodes = np.arange(len(texts))
    clusters = np.arange(len(texts))
    edges = list(
        spanning_links(shingle_bags(pa.array(texts), 5), nodes, nodes, 0.79999)
    )
    for edge in edges:
        low, high = sorted(clusters[list(edge)])
        clusters[clusters == high] = low
    assert dict(enumerate(clusters)) == brute_force_clusters(texts)
    assert 0 < len(edges) == len(texts) - len(set(clusters))


def test_spanning_links_are_empty_without_query_nodes():
    assert (
        list(
            spanning_links(
                shingle_bags(pa.array(["a b", "a b"]), 5),
                np.arange(2),
                np.arange(0),
                0.8,
            )
        )
        == []
    )


def test_clusters_match_brute_force(spark):
    rng = random.Random(2)
    base, passage, window_words, long_doc = (
        generate_words(rng, count) for count in (150, 90, 400, 60_000)
    )
    texts = [apply_random_edits(rng, base, rng.randint(0, 5)) for _ in range(120)]
    texts += [
        " ".join(passage + generate_words(rng, rng.randint(6, 30))) for _ in range(100)
    ]
    texts += [" ".join(window_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        " ".join(base[:44]),
        " ".join(base[:54]),
        " ".join(long_doc),
        apply_random_edits(rng, long_doc, 50),
        *EDGE_CASE_TEXTS,
        "X",
    ]
    rng.shuffle(texts)
    assert dict(
        near_duplicate_classes(table(spark, enumerate(texts))).collect()
    ) == brute_force_clusters(texts)


def test_finds_near_duplicates_in_large_bucket_without_unique_shingles(spark):
    rng = random.Random(3)
    passage = generate_words(rng, 60)
    segments = [generate_words(rng, 12) for _ in range(7)]
    texts = [" ".join(passage + sum(rng.sample(segments, 4), [])) for _ in range(130)]
    actual = near_duplicate_classes(
        table(spark, enumerate(texts)), Similarity(block_shingles=500)
    )
    assert dict(actual.collect()) == brute_force_clusters(texts)


def test_large_clusters_and_shared_passage_require_few_comparisons(spark, monkeypatch):
    rng = random.Random(4)
    base = generate_words(rng, 200)
    passage = generate_words(rng, 80)
    candidate_counts = []
    texts = [apply_random_edits(rng, base, 1) for _ in range(1500)] + [
        " ".join(base)
    ] * 1500
    texts += [" ".join(passage + generate_words(rng, 20)) for _ in range(1500)]

    def count_candidates(step, df, *args):
        candidate_counts.append(df.count())
        return step(df, *args)

    for name in ("_verified", "_links_of_outsiders"):
        monkeypatch.setattr(
            near_duplicates,
            name,
            partial(count_candidates, getattr(near_duplicates, name)),
        )
    clusters = dict(near_duplicate_classes(table(spark, enumerate(texts))).collect())
    assert clusters == {
        doc_id: 0 if doc_id < 3000 else doc_id for doc_id in range(4500)
    }
    assert sum(candidate_counts) < 5 * len(texts)


def test_keeps_one_row_per_cluster_with_all_columns(spark):
    rows = [
        (5, "a b", 1, 1),
        (2, "A  b", 2, 2),
        (2, "A  b", 2, 2),
        (None, "a b", 3, 3),
        (8, None, 4, 4),
        (9, "", 5, 5),
    ]
    deduplicated = drop_near_duplicates(
        table(spark, rows, "doc_id int, text string, class_id int, node int")
    )
    assert to_multiset(deduplicated) == Counter([rows[1], rows[3], rows[4]])


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicate_classes(table(spark, [])).collect() == []
