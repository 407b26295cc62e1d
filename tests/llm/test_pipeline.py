import random

import pytest

import corpus_pipeline
from swapmeet.llm.pieces import decode_ids
from swapmeet.llm.queries import load_default_piece_model
from swapmeet.workspace import materialize
from tests.llm.corpus import generate_prose, table

CORPUS_SCHEMA = "doc_id long, text string, n_chars long, kept string, n_lines string, class_id string, items string"


def write_corpus(spark, folder, rows: list[tuple], benchmark_text: str) -> str:
    docs = [
        (doc_id, text, text and len(text) or None, "a", None, "c", "d")
        for doc_id, text in rows
    ]
    table(spark, docs, CORPUS_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    table(
        spark, [(1, benchmark_text), (None, None)], "item_id long, text string"
    ).write.parquet(f"{folder}/benchmark.parquet")
    table(spark, [(1, 1), (2, None)], "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    rng = random.Random(1)
    footer = generate_prose(rng, 1)
    benchmark_text = generate_prose(rng, 1)
    duplicate_text = generate_prose(rng, 1, 200)
    long_text = generate_prose(rng, 4000)
    rows = [(doc_id, f"{generate_prose(rng)}\n{footer}") for doc_id in (1, 2, 3)]
    rows += [
        (4, duplicate_text),
        (4, duplicate_text),
        (5, duplicate_text + " More."),
        (6, f"{generate_prose(rng)} {benchmark_text}"),
        (7, long_text),
        (None, generate_prose(rng)),
    ]
    rows += [(8, None), (9, ""), (10, generate_prose(rng).replace(" ", "### "))]
    folder = write_corpus(spark, tmp_path, rows, benchmark_text)

    results = [spark.read.parquet(f"{folder}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], folder)))
    ids_by_stage = [
        [row.doc_id for row in df.select("doc_id").orderBy("doc_id").collect()]
        for df in results[1:]
    ]
    assert (
        ids_by_stage
        == [[None, 1, 2, 3, 4, 4, 5, 6, 7]] * 2
        + [[None, 1, 2, 3, 4, 6, 7]]
        + [[None, 1, 2, 3, 4, 7]] * 2
    )
    assert all(df.dtypes == results[0].dtypes for df in results[:-1])

    decoded = decode_ids(results[-1], load_default_piece_model()).drop("ids").collect()
    assert [row.doc_id for row in decoded if footer in row.text] == [3]
    assert all(
        dict(rows)[row.doc_id].startswith(row.text) and row.n_chars == len(row.text)
        for row in decoded
    )
    assert {(row.kept, row.n_lines, row.class_id, row.items) for row in decoded} == {
        ("a", None, "c", "d")
    }


@pytest.mark.concurrent
@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]], ids=["empty", "no words"])
@pytest.mark.parametrize(
    ("stage", "left"), list(zip(dict(corpus_pipeline.STAGES).values(), (0, 2, 1, 2, 2)))
)
def test_stage_handles_uncleaned_input(spark, data_root, rows, stage, left):
    assert stage(spark, table(spark, rows), f"{data_root}/sf0.001").count() == min(
        left, len(rows)
    )


def test_pipeline_retains_most_sample_documents(spark, data_root):
    result = (
        corpus_pipeline.run(spark, f"{data_root}/sf0.001")
        .select("doc_id", "round_trips")
        .collect()
    )
    assert 130 < len(dict(result)) == len(result) < 190 and all(
        row.round_trips for row in result
    )
