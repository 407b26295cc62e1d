"""Queries that run each corpus operator on a full table with production settings and return a report to validate or save.

``folder`` contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``conversations``, each as ``NAME.parquet``.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
)

from swapmeet.llm.chat import format_chats
from swapmeet.llm.decontamination import find_benchmark_overlaps
from swapmeet.llm.frames import literal_table
from swapmeet.llm.language_model import fit_class_model, score_texts
from swapmeet.llm.near_duplicates import near_duplicate_classes
from swapmeet.llm.pieces import PieceModel, encode_texts, load_piece_model
from swapmeet.llm.quality import fit_line_model, score_quality
from swapmeet.llm.repeated_lines import drop_repeated_lines
from swapmeet.llm.resharding import ShardedTable, reshard, row_size
from swapmeet.llm.toxicity import fit_toxicity_model, score_toxicity
from swapmeet.llm.url_rules import apply_url_rules
from swapmeet.sources.files import repartition_single_file

PIECE_MODEL_FILE = "piece_bpe_32k.model"
SHARDS = 40
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

# Slow but simple reference implementations in DuckDB SQL, over views named after the tables.
DEDUPLICATED_LINES_SQL = (
    Path(__file__).with_name("deduplicated_lines.sql").read_text("utf-8")
)
BENCHMARK_CONTAMINATION_SQL = (
    Path(__file__).with_name("benchmark_contamination.sql").read_text("utf-8")
)
URL_VERDICTS_SQL = Path(__file__).with_name("url_verdicts.sql").read_text("utf-8")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_single_file(
        read_table(spark, folder, "documents"),
        f"{folder}/documents.parquet",
        ["doc_id"],
    )


def load_default_piece_model(tokenizer_folder: str | None = None) -> PieceModel:
    """Load the tokenizer model from ``tokenizer_folder``, falling back to the ``TOKENIZER_DIR`` environment variable."""
    folder = tokenizer_folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"set TOKENIZER_DIR to the folder that holds {PIECE_MODEL_FILE}"
        )
    return load_piece_model(Path(folder, PIECE_MODEL_FILE))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate class and flag the representative to keep."""
    classes = near_duplicate_classes(read_documents(spark, folder))
    return classes.withColumn("kept", col("doc_id") == col("class_id"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, boilerplate lines and whether it passes the quality filter."""
    docs = read_documents(spark, folder)
    scored_docs = score_quality(
        docs, fit_line_model(docs, read_table(spark, folder, "labels"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored_docs.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "content_share",
        "boilerplate_lines",
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines, keeping those with the highest ``doc_id``, and return line counts and a hash of the remaining text."""
    return drop_repeated_lines(
        read_documents(spark, folder).select("doc_id", "text"), keep="last"
    ).select(
        "doc_id",
        "n_lines",
        size("dropped_lines").cast("long").alias("n_dropped"),
        sha2(coalesce("text", lit("")), 256).alias("kept_sha256"),
    )


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Format conversations as ChatML with assistant spans, excluding any that are a prefix of another."""
    return format_chats(read_table(spark, folder, "conversations"))


def encoded_documents(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's token ids and whether they decode back to the original text."""
    encoded = encode_texts(
        read_documents(spark, folder), load_default_piece_model(tokenizer_folder)
    )
    return encoded.select("doc_id", "ids", "n_tokens", "round_trips")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, with a count and hash of the matching items."""
    overlaps = find_benchmark_overlaps(
        read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("items").cast("long").alias("n_items"),
        sha2(
            array_join(sort_array(col("items").cast("array<string>")), ","), 256
        ).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of 20% of the documents for evaluation."""
    docs = read_documents(spark, folder)
    is_held_out = _is_in_first_fold(5)
    model = fit_toxicity_model(
        docs, read_table(spark, folder, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Apply ``URL_RULES`` to each page. Pages that match no rule are allowed."""
    rules = literal_table(spark, URL_RULES, "host string, path string, verdict string")
    return apply_url_rules(read_table(spark, folder, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return document log probabilities under a class-based model trained on 90% of the documents and a unigram baseline."""
    docs = read_documents(spark, folder)
    is_held_out = _is_in_first_fold(10)
    model = fit_class_model(docs.filter(~is_held_out))
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def resharded_documents(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Reshard the table from one shard per file into 40 equal-sized shards and return each document's location."""
    source_table = ShardedTable.of_files(spark, f"{folder}/documents.parquet")
    resharded_table = reshard(spark, source_table, [1] * SHARDS, output)
    return resharded_table.read(spark).select(
        "doc_id",
        row_size().alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def _is_in_first_fold(n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(0)
