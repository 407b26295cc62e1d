"""Run every report and the pipeline on synthetic tables with nulls, duplicates and conflicting column names."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from swapmeet import llm
from swapmeet.llm.cli import REPORTS
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose

JOBS = [*REPORTS, corpus_pipeline.run]
# Words from the operators' string literals, which include all of their intermediate and output column names.
QUOTED_NAMES = {
    name
    for module in [
        *Path(llm.__file__).parent.glob("*.py"),
        Path(corpus_pipeline.__file__),
    ]
    for name in re.findall(
        r"\b[a-z][a-z_]*\b",
        " ".join(re.findall(r'"([a-z_, .<>]+)"', module.read_text("utf-8"))),
    )
}


def build_edge_case_tables() -> dict[str, pa.Table]:
    rng = random.Random(1)
    footer = generate_prose(rng, 1)
    benchmark_text = generate_prose(rng, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        *[f"{generate_prose(rng)}\n{footer}" for _ in range(12)],
        f"{generate_prose(rng)} {benchmark_text}",
        "x" * 5_000,
        benchmark_text,
    ]
    ids = [*range(len(texts) - 2), -(2**63), None]
    labels = rng.choices([0, 1, 1, None], k=len(texts))
    urls = [None, "", "://", "https://A.example.net/en/x", "http://b.net/"]
    columns_by_table = {
        "documents": {"doc_id": ids, "text": texts, "n_chars": labels},
        "labels": {
            "doc_id": ids,
            "quality": [label and 1 or None for label in labels],
            "toxic": labels,
        },
        "benchmark": {"item_id": [1, 2, None], "text": [benchmark_text, None, ""]},
        "pages": {"page_id": [1, 2, 3, 3, None], "url": urls},
        "conversations": {
            "conv_id": [1, 1, 2, 3, None],
            "turn": [0, 1, 0, None, 0],
            "role": ["user", "assistant", "user", None, "user"],
            "text": ["hi", None, "hi", "", "lost"],
        },
    }
    return {
        name: pa.concat_tables([pa.table(columns)] * 2)
        for name, columns in columns_by_table.items()
    }


def with_clashing_columns(rows: pa.Table) -> pa.Table:
    extra_columns = {
        name: [[True]] * len(rows)
        for name in sorted(QUOTED_NAMES - set(rows.column_names))
    }
    return pa.table(
        dict(zip(rows.column_names, rows.columns))
        | extra_columns
        | {"dotted.name": [1] * len(rows)}
    )


@pytest.fixture(scope="module")
def folders(tmp_path_factory) -> dict[str, str]:
    variants = {
        "plain": lambda rows: rows,
        "clashing": with_clashing_columns,
        "empty": lambda rows: rows[:0],
    }
    paths = {variant: str(tmp_path_factory.mktemp(variant)) for variant in variants}
    for name, rows in build_edge_case_tables().items():
        for variant, transform in variants.items():
            pq.write_table(transform(rows), f"{paths[variant]}/{name}.parquet")
    return paths


@pytest.mark.concurrent
@pytest.mark.parametrize("job", JOBS)
def test_extra_columns_do_not_affect_results(spark, folders, job):
    plain_df, clashing_df = (
        job(spark, folders[variant]) for variant in ("plain", "clashing")
    )
    columns = [
        F.round(name, 6) if dtype == "double" else name
        for name, dtype in plain_df.dtypes
    ]
    expected, actual = (
        sorted(map(repr, df.select(*columns).collect()))
        for df in (plain_df, clashing_df)
    )
    assert actual == expected != []


@pytest.mark.concurrent
@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_no_rows(spark, folders, job):
    assert job(spark, folders["empty"]).collect() == []
