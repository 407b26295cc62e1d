"""Tests for the toxicity classifier. All insults and their misspellings are synthetic."""

import random
from string import ascii_lowercase

import pytest

from swapmeet.llm import queries, toxicity
from swapmeet.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, table

LABEL_SCHEMA = "doc_id long, toxic int"


def test_classifies_held_out_documents_accurately(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scores_df = queries.toxicity_scores(spark, folder).filter("held_out")
    labelled_df = scores_df.join(queries.read_table(spark, folder, "labels"), "doc_id")
    positive_rates = dict(labelled_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01


def test_flags_unseen_misspellings_but_not_edge_case_texts(spark):
    rng = random.Random(1)
    insults = ["grumbolwick", "snarfdoodle"]
    rows = [
        (
            doc_id,
            generate_prose(rng, 2)
            + (f" {rng.choice(insults)}" if doc_id % 4 == 0 else ""),
        )
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (400, 0),
        (999, 1),
    ]
    model = fit_toxicity_model(
        table(spark, [*rows, (400, None)]), table(spark, labels, LABEL_SCHEMA)
    )

    toxic_texts = [
        f"{generate_prose(rng, 1)} {word}"
        for word in ("GRUMBOLWIK", "snarfdoodles!", "snarffdoodle")
    ]
    clean_texts = [*EDGE_CASE_TEXTS, generate_prose(rng), generate_prose(rng, 10_000)]
    cases = [
        (None, text, text in toxic_texts) for text in 2 * toxic_texts + clean_texts
    ]
    scored = score_toxicity(
        table(spark, cases, "doc_id long, text string, toxicity boolean"), model
    ).collect()
    assert sorted(row.text for row in scored if row.toxicity >= 0.5) == sorted(
        2 * toxic_texts
    )
    assert len(scored) == len(cases) and all(0 <= row.toxicity <= 1 for row in scored)


def test_flags_rare_insults_in_large_vocabulary(spark):
    rng = random.Random(2)
    insults = ["".join(rng.choices(ascii_lowercase, k=10)) for _ in range(150)]
    toxic_texts = [
        f"you are a {insult}" for insult in insults[:100] * 16 + insults[100:] * 9
    ]
    texts = toxic_texts + ["you are a friend"] * 6000
    labels = [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))]
    model = fit_toxicity_model(
        table(spark, enumerate(texts)), table(spark, labels, LABEL_SCHEMA)
    )
    scored = score_toxicity(table(spark, enumerate(set(texts))), model).collect()
    assert {row.text for row in scored if row.toxicity >= 0.5} == set(toxic_texts)


def test_distributed_gradient_aggregation_matches_driver_training(spark, monkeypatch):
    rng = random.Random(3)
    docs_df = table(
        spark,
        [
            (doc_id, generate_prose(rng, 1) + " grumbolwick" * (doc_id % 3 == 0))
            for doc_id in range(100)
        ],
    )
    labels_df = table(
        spark, [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(100)], LABEL_SCHEMA
    )
    driver_model = fit_toxicity_model(docs_df, labels_df, steps=3)
    monkeypatch.setattr(toxicity, "_MAX_DRIVER_SHARES", 0)
    assert len(driver_model.subwords)
    for actual, expected in zip(
        fit_toxicity_model(docs_df, labels_df, steps=3), driver_model
    ):
        assert actual == pytest.approx(expected)


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0.25), ([(1, 0)], 0), ([(1, 1)], 1)]
)
def test_insufficient_labels_yield_constant_score(spark, labels, expected):
    docs_df = table(spark, [(1, "some words"), (2, None)])
    model = fit_toxicity_model(docs_df, table(spark, labels, LABEL_SCHEMA))
    assert [
        row.toxicity for row in score_toxicity(docs_df, model).collect()
    ] == pytest.approx([expected] * 2, abs=0.01)
    assert score_toxicity(table(spark, []), model).collect() == []
