"""Five-stage pipeline that turns raw documents into the token IDs of a training corpus.

Each stage is a function ``(spark, docs, sf_dir)`` that processes the full output of the previous stage. ``sf_dir``
is the directory of the corpus tables, from which the stages read the quality labels and the benchmark.
All stages but the last preserve the columns of ``docs``, including extra ones, and return no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from swapmeet.llm.cli import main
from swapmeet.llm.decontamination import drop_contaminated
from swapmeet.llm.frames import apply_preserving_columns
from swapmeet.llm.near_duplicates import drop_near_duplicates
from swapmeet.llm.pieces import encode_texts
from swapmeet.llm.quality import fit_line_model, score_quality
from swapmeet.llm.queries import read_documents, read_table, load_default_piece_model
from swapmeet.llm.repeated_lines import drop_repeated_lines
from swapmeet.workspace import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are null, empty, too short, too repetitive or mostly boilerplate."""
    model = fit_line_model(docs, read_table(spark, sf_dir, "labels"))
    return apply_preserving_columns(
        docs, lambda df: score_quality(df, model).filter("kept")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines shared by three documents from all but the newest. Keeps all rows and updates ``n_chars``."""
    deduped_df = apply_preserving_columns(
        docs, lambda df: drop_repeated_lines(df, keep="last")
    )
    return (
        deduped_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster. Rows with a null ID are retained."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, replacing ``text`` with ``ids``, ``n_tokens`` and ``round_trips``. Null text has no IDs."""
    return encode_texts(docs, load_default_piece_model()).drop("text")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    main(jobs=[run])
