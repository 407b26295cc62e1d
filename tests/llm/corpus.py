"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from swapmeet.llm.frames import literal_table

DOCUMENT_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\t\r\x0b\x0c",
    "x",
    "É É\u00a0é ΟΔΟΣ",
    "日本語 🙂\x00 text",
    "a\r\nb\r\n",
    "▁ marked▁",
]
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zen".split()


def table(
    spark: SparkSession, rows: Iterable, schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    return literal_table(spark, list(rows), schema).repartition(3)


def generate_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(
    rng: random.Random, n_lines: int = 4, words_per_line: int = 25
) -> str:
    return "\n".join(
        " ".join(generate_words(rng, words_per_line)).capitalize() + "."
        for _ in range(n_lines)
    )


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def ascii_split(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]
