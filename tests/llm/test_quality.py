import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from swapmeet.llm import crf, queries
from swapmeet.llm.quality import PRIOR_MODEL, fit_line_model, score_quality
from tests.llm.corpus import EDGE_CASE_TEXTS, ascii_split, generate_prose, table


def plain_counts(text: str | None) -> tuple:
    words = ascii_split(text)
    lines = [line for line in (text or "").split("\n") if ascii_split(line)]
    ngrams = list(zip(*[words[offset:] for offset in range(5)]))
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 10 or 100 * n_repeated_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
    )


def path_score(scores: np.ndarray, transition: np.ndarray, path: tuple) -> float:
    return scores[range(len(path)), path].sum() + sum(
        transition[step] for step in pairwise(path)
    )


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 1, 6, 2, 0])
    model = crf.Crf(rng.normal(size=(4, 3)), 2 * rng.normal(size=(3, 3)))
    features = rng.normal(size=(lengths.sum(), 4))
    expected = []
    for scores in filter(len, np.split(features @ model.emission, np.cumsum(lengths))):
        expected += max(
            product(range(3), repeat=len(scores)),
            key=lambda p: path_score(scores, model.transition, p),
        )
    assert crf.viterbi(model, features, lengths).tolist() == expected


def test_crf_fit_recovers_true_parameters():
    rng = np.random.default_rng(2)
    paths = list(product(range(2), repeat=4))
    true_model = crf.Crf(
        np.array([[0, 1.5], [0, -1.0]]), np.array([[1.0, 0], [0, 1.0]])
    )
    features = rng.normal(size=(1500, 4, 2))
    scores = np.array(
        [
            [path_score(emissions, true_model.transition, p) for p in paths]
            for emissions in features @ true_model.emission
        ]
    )
    labels = np.array(paths)[(scores + rng.gumbel(size=scores.shape)).argmax(axis=1)]
    fitted_model = crf.fit(
        crf.Crf(np.zeros((2, 2)), np.zeros((2, 2))), features, labels
    )
    assert np.diff(fitted_model.emission).ravel() == pytest.approx(
        [1.5, -1.0], abs=0.15
    )
    assert np.sum(fitted_model.transition * [[1, -1], [-1, 1]]) == pytest.approx(
        2, abs=0.25
    )


def test_quality_metrics_match_python_reference(spark):
    rng = random.Random(1)
    texts = [
        "".join(
            rng.choices(["a ", "b ", "é#", "\n", "\r", "<| "], k=rng.randint(0, 90))
        )
        for _ in range(400)
    ]
    boundary_text = "a b c d e " * 2 + " ".join(map(str, range(40)))
    texts += [
        *EDGE_CASE_TEXTS,
        boundary_text,
        boundary_text[:-3],
        generate_prose(rng, 9_000, 20),
        "w " * 9,
        "y" * 2_000_000,
    ]
    scored = (
        score_quality(table(spark, enumerate(texts)))
        .orderBy("doc_id")
        .drop("text")
        .collect()
    )
    assert [(*row[1:6], row.base_failed) for row in scored] == list(
        map(plain_counts, texts)
    )
    assert not any(row.kept and row.base_failed for row in scored)


def test_content_line_ratio_determines_whether_document_is_kept(spark):
    rng = random.Random(2)
    menus = [" | ".join(generate_prose(rng, 1, 12).upper().split()) for _ in range(6)]
    texts = [
        "\n".join([menus[0], "", generate_prose(rng), menus[1]]),
        "\n".join([generate_prose(rng, 1, 12), *menus]),
    ]
    article, portal = (
        score_quality(table(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert (article.kept, article.boilerplate_lines) == (True, [0, 6])
    assert (portal.kept, portal.base_failed, portal.boilerplate_lines) == (
        False,
        False,
        [1, 2, 3, 4, 5, 6],
    )


def test_trained_model_predicts_held_out_labels(spark, data_root):
    docs_df, labels_df = (
        queries.read_table(spark, f"{data_root}/sf0.1", name)
        for name in ("documents", "labels")
    )
    model = fit_line_model(docs_df, labels_df.filter("doc_id % 2 = 0"))
    scored_df = score_quality(
        docs_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id"), model
    ).filter("NOT base_failed")
    keep_rates = dict(
        scored_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] > 0.998 and keep_rates[0] < 0.03


def test_handles_edge_case_rows_invalid_labels_and_conflicting_columns(spark):
    text = generate_prose(random.Random(3))
    docs_df = table(
        spark,
        [(None, text, "x"), (1, text, "y"), (1, text, "y")],
        "doc_id long, text string, kept string",
    )
    labels_df = table(spark, [(1, None), (None, 1), (1, 7)], "doc_id long, quality int")
    assert fit_line_model(docs_df, labels_df) is PRIOR_MODEL
    assert [row.kept for row in score_quality(docs_df).collect()] == [True] * 3
    assert score_quality(table(spark, [])).collect() == []
