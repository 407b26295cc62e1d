import random
import re
from collections import Counter, defaultdict

import pytest

from swapmeet.llm.decontamination import find_benchmark_overlaps, drop_contaminated
from tests.compare import to_multiset
from tests.llm.corpus import EDGE_CASE_TEXTS, lower_ascii, generate_words, table

ITEM_SCHEMA = "item_id long, text string"


def tokenize_words(text: str | None) -> tuple:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def reference_overlaps(docs: list[tuple], items: list[tuple]) -> Counter:
    items_by_ngram = defaultdict(set)
    results = Counter()
    for item_id, text in items:
        for start in range(max(len(words := tokenize_words(text)) - 9, bool(words))):
            items_by_ngram[words[start : start + 10]].add(item_id)
    for doc_id, text in docs:
        words = tokenize_words(text)
        matched_positions = set()
        matched_items = set()
        for width in set(map(len, items_by_ngram)):
            for start in range(len(words) - width + 1):
                if words[start : start + width] in items_by_ngram:
                    matched_positions.update(range(start, start + width))
                    matched_items |= items_by_ngram[words[start : start + width]]
        results[
            doc_id,
            len(words),
            tuple(sorted(matched_positions)),
            tuple(sorted(matched_items - {None})),
        ] += 1
    return results


@pytest.mark.concurrent
@pytest.mark.parametrize("shingle_words", [1, 5, 12])
def test_overlaps_match_brute_force_search(spark, shingle_words):
    rng = random.Random(1)

    def generate_text(max_words: int) -> str:
        return "".join(
            rng.choice(["a", "A", "b"]) + rng.choice(" _\n,")
            for _ in range(rng.randint(7, max_words))
        )

    leaked_text = " ".join(generate_words(rng, 14))
    items = list(
        enumerate(
            [generate_text(16) for _ in range(12)]
            + [leaked_text, leaked_text, "É é", "x", "!?", None, ""]
        )
    )
    items += [items[0], (None, "日本語")]
    texts = [generate_text(60) for _ in range(150)] + [
        *EDGE_CASE_TEXTS,
        "é é",
        "É, é!",
        " ".join(leaked_text.split()[:9]),
    ]
    docs = list(
        enumerate(
            [
                *texts,
                " ".join(generate_words(rng, 100_000)) + "\n" + leaked_text.upper(),
            ]
        )
    )
    docs += [docs[0], (1, leaked_text), (None, leaked_text), (None, "clean")]
    actual = find_benchmark_overlaps(
        table(spark, docs),
        table(spark, items, ITEM_SCHEMA),
        shingle_words=shingle_words,
    )
    assert to_multiset(
        actual.select("doc_id", "n_words", "hit_words", "items")
    ) == reference_overlaps(docs, items)


@pytest.mark.concurrent
@pytest.mark.parametrize(
    ("n_docs", "items", "kept"),
    [(3, [(1, "B c")], [1, 2]), (3, [], [0, 1, 2]), (0, [(1, "b")], [])],
)
def test_keeps_uncontaminated_rows_with_all_columns(spark, n_docs, items, kept):
    rows = [(0, "a b c", 1, 2), (1, "a c b", 3, 4), (2, None, 5, 6)]
    docs = table(
        spark, rows[:n_docs], "doc_id long, text string, document int, words int"
    )
    assert to_multiset(
        drop_contaminated(docs, table(spark, items, ITEM_SCHEMA))
    ) == Counter(rows[doc_id] for doc_id in kept)
