import random
from collections import Counter, defaultdict

import pytest

from swapmeet.llm import repeated_lines
from swapmeet.llm.frames import document_key
from swapmeet.llm.repeated_lines import MAX_BROADCAST_WORDS, drop_repeated_lines
from tests.compare import to_multiset
from tests.llm.corpus import EDGE_CASE_TEXTS, lower_ascii, generate_prose, table


def normalize_line(line: str) -> str:
    return lower_ascii(line).strip(" \t\n\v\f\r")


def deduplicate_in_python(rows: list[tuple], choose) -> Counter:
    doc_ids_by_line = defaultdict(set)
    results = Counter()
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)] |= {doc_id} - {None}
    canonical_doc_ids = {
        key: choose(ids)
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 20 and len(ids) >= 3
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        keep_mask = [
            canonical_doc_ids.get(normalize_line(line), doc_id) == doc_id
            for line in lines
        ]
        deduped_text = text and "\n".join(
            line for line, keep in zip(lines, keep_mask) if keep
        )
        results[
            doc_id,
            deduped_text,
            len(lines),
            tuple(index for index, keep in enumerate(keep_mask) if not keep),
        ] += 1
    return results


@pytest.mark.concurrent
@pytest.mark.parametrize(
    ("keep", "choose", "broadcast"),
    [("first", min, MAX_BROADCAST_WORDS), ("last", max, 0)],
)
def test_deduplication_matches_python_reference(spark, keep, choose, broadcast):
    rng = random.Random(1)
    pool = (
        generate_prose(rng, 200, 5).split("\n")
        + ["é" * 19, "é" * 20, "É" * 20, "", "short"] * 3
    )
    transforms = [str, str.upper, " {}\r".format, "\u00a0{}".format]
    texts = [
        "\n".join(rng.choice(transforms)(line) for line in rng.choices(pool, k=5))
        for _ in range(200)
    ]
    rows = list(
        enumerate(
            [
                *texts,
                "\n".join(rng.choices(pool[:9], k=50_000)),
                *EDGE_CASE_TEXTS,
                pool[0],
            ]
        )
    )
    rows += [rows[0], rows[0], (1, texts[2]), (None, texts[3]), (None, None)]
    result_df = drop_repeated_lines(
        table(spark, rows), keep=keep, max_broadcast_words=broadcast
    )
    assert to_multiset(
        result_df.select("doc_id", "text", "n_lines", "dropped_lines")
    ) == deduplicate_in_python(rows, choose)


def test_candidates_include_all_duplicates_with_few_false_positives(spark):
    rng = random.Random(2)
    footer = generate_prose(rng, 1)
    docs_df = table(
        spark,
        [(doc_id, f"{generate_prose(rng, 20, 8)}\n{footer}") for doc_id in range(1000)],
    )
    candidates_df = repeated_lines._find_candidate_lines(
        docs_df.select(document_key(), "text"), 20, MAX_BROADCAST_WORDS
    )
    match_counts = Counter(
        row.key == normalize_line(footer) for row in candidates_df.collect()
    )
    assert match_counts[True] == 1000 and match_counts[False] < 200


def test_preserves_extra_columns_and_handles_empty_input(spark):
    line = "a line that is long enough"
    schema = "doc_id long, text string, document int, key int, n_lines string"
    result_df = drop_repeated_lines(
        table(spark, [(doc_id, line, 7, 8, "old") for doc_id in range(3)], schema)
    )
    assert to_multiset(result_df) == Counter(
        [(0, line, 7, 8, 1, ()), (1, "", 7, 8, 1, (0,)), (2, "", 7, 8, 1, (0,))]
    )
    assert drop_repeated_lines(table(spark, [])).collect() == []
