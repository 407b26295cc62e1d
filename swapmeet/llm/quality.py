"""Quality filtering: label lines with a conditional random field (CRF) and score documents by content fraction.

Words are separated by ASCII whitespace and lines by ``\\n``. Scoring does not require a shuffle.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, posexplode, xxhash64

from swapmeet.llm import crf
from swapmeet.llm.arrays import (
    sizes_to_offsets,
    flatten_bytes,
    hash_windows,
    to_list_array,
    mix64,
    split_words,
)
from swapmeet.llm.frames import derive_columns, labelled_sample

CONTENT, BOILERPLATE = 0, 1
REPEAT_WINDOW_WORDS = 5

# Weight of each line feature before training. Features are in [0, 1]; positive weights favour boilerplate.
PRIOR_WEIGHTS = {
    "constant": -2.0,
    "symbols_per_word": 8.0,
    "exclamations_per_word": 4.0,
    "capital_share": 3.0,
    "digit_share": 3.0,
    "stutter_share": 8.0,
    "repeat_share": 1.0,
    "repeats_a_line": 1.0,
    "shortness": 2.0,
    "ends_a_sentence": -1.5,
}
PRIOR_MODEL = crf.Crf(
    np.array([[0.0, weight] for weight in PRIOR_WEIGHTS.values()]), np.eye(2)
)

# Byte categories that are counted separately for each line.
_BYTE_KINDS = {
    "other": b"",
    "space": b" \t\n\v\f\r",
    "continuation": bytes(range(0x80, 0xC0)),
    "symbol": b"#*$%&|<>",
    "exclamation": b"!",
    "capital": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
}
_KIND_OF_BYTE = np.array(
    [
        sum(
            kind for kind, members in enumerate(_BYTE_KINDS.values()) if byte in members
        )
        for byte in range(256)
    ],
    np.uint8,
)
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_RUN_LINES, _CHAIN_LINES = 3, 12


class _Lines(NamedTuple):
    """Text index, line number, counts and features of each non-blank line."""

    owner: np.ndarray
    number: np.ndarray
    counts: dict[str, np.ndarray]
    features: np.ndarray


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 5_000,
    max_lines: int = 24_000,
) -> crf.Crf:
    """Train the line-level CRF on at most ``max_lines`` lines from ``max_documents`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad; other values and nulls are ignored.
    Each line inherits its document's label. Short runs of lines are concatenated into sequences in random order
    so that the model also sees label transitions. Returns ``PRIOR_MODEL`` if there are no labelled lines.
    """
    sample = labelled_sample(docs, labels, "quality", max_documents)
    lines = derive_columns(sample, _feature_lists, "lines array<array<double>>").select(
        "doc_id", "label", posexplode("lines").alias("line", "features")
    )
    run_hash = xxhash64("doc_id", floor(col("line") / _RUN_LINES))
    train_lines = (
        lines.orderBy(run_hash, "line", "label", "features")
        .limit(max_lines)
        .select("features", "label")
        .toArrow()
    )
    train_lines = train_lines.slice(
        0, len(train_lines) - len(train_lines) % _CHAIN_LINES
    )
    if len(train_lines) == 0:
        return PRIOR_MODEL
    features = (
        pc.list_flatten(train_lines["features"])
        .to_numpy()
        .reshape(-1, _CHAIN_LINES, len(PRIOR_WEIGHTS))
    )
    line_labels = np.where(train_lines["label"].to_numpy() == 1, CONTENT, BOILERPLATE)
    return crf.fit(PRIOR_MODEL, features, line_labels.reshape(-1, _CHAIN_LINES))


def score_quality(
    docs: DataFrame,
    model: crf.Crf = PRIOR_MODEL,
    min_content_share: float = 0.5,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Add quality columns to every row, including rows with null or duplicate ids:

    * ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``);
    * ``n_dup_lines``: number of non-blank lines that duplicate an earlier line;
    * ``n_repeat_words``: number of words in a five-word window that occurs more than once in the text;
    * ``boilerplate_lines``: zero-based indices of the lines labelled as boilerplate. Ties count as content;
    * ``content_share``: fraction of ``word_chars`` in content lines, or 0 for a text without words;
    * ``base_failed``: true if there are too few words or too many repeated ones, so null and empty texts fail;
    * ``kept``: true if the base checks pass and ``content_share`` is at least ``min_content_share``.
    """
    schema = (
        ", ".join(f"{name} long" for name in _COUNTS)
        + ", boilerplate_lines array<int>, content_share double"
    )
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    return (
        derive_columns(docs, partial(_label_lines, model), schema)
        .withColumn("base_failed", (col("n_words") < min_words) | too_repetitive)
        .withColumn(
            "kept", ~col("base_failed") & (col("content_share") >= min_content_share)
        )
    )


def _label_lines(model: crf.Crf, texts: pa.Array) -> dict:
    lines = _extract_line_features(texts)
    sum_by_text = partial(np.bincount, minlength=len(texts))
    is_boilerplate = (
        crf.viterbi(model, lines.features, sum_by_text(lines.owner)) == BOILERPLATE
    )
    totals = {
        name: sum_by_text(lines.owner, counts).astype(np.int64)
        for name, counts in lines.counts.items()
    }
    content_chars = sum_by_text(
        lines.owner, lines.counts["word_chars"] * ~is_boilerplate
    )
    return totals | {
        "boilerplate_lines": to_list_array(
            lines.number[is_boilerplate],
            sizes_to_offsets(sum_by_text(lines.owner[is_boilerplate])),
        ),
        "content_share": content_chars / np.maximum(totals["word_chars"], 1),
    }


def _feature_lists(texts: pa.Array) -> dict:
    lines = _extract_line_features(texts)
    vectors = to_list_array(
        lines.features.ravel(), np.arange(len(lines.owner) + 1) * len(PRIOR_WEIGHTS)
    )
    return {
        "lines": to_list_array(
            vectors, sizes_to_offsets(np.bincount(lines.owner, minlength=len(texts)))
        )
    }


def _extract_line_features(texts: pa.Array) -> _Lines:
    line_lists = pc.split_pattern(texts, "\n")
    trimmed = pc.ascii_trim_whitespace(line_lists.flatten())
    nonblank_idx = np.flatnonzero(pc.binary_length(trimmed).to_numpy())
    lines = line_lists.flatten().take(nonblank_idx)
    text_idx = pc.list_parent_indices(line_lists).to_numpy()[nonblank_idx]

    byte_counts = _count_byte_kinds(lines)
    n_chars = (
        sum(byte_counts.values()) - byte_counts["space"] - byte_counts["continuation"]
    )
    n_words, n_adjacent_repeats, n_repeat_words = _count_words(lines, text_idx)
    is_duplicate = pd.Index(
        text_idx << 32 | lines.dictionary_encode().indices.to_numpy()
    ).duplicated()
    trimmed_bytes, trimmed_offsets = flatten_bytes(trimmed)
    features = {
        "constant": np.ones(len(lines)),
        "symbols_per_word": np.minimum(byte_counts["symbol"] / n_words, 1),
        "exclamations_per_word": np.minimum(byte_counts["exclamation"] / n_words, 1),
        "capital_share": byte_counts["capital"] / (n_chars + 1),
        "digit_share": byte_counts["digit"] / (n_chars + 1),
        "stutter_share": n_adjacent_repeats / n_words,
        "repeat_share": n_repeat_words / n_words,
        "repeats_a_line": is_duplicate,
        "shortness": 1 / n_words,
        "ends_a_sentence": np.isin(
            trimmed_bytes[trimmed_offsets[nonblank_idx + 1] - 1], list(b".?!")
        ),
    }
    counts = dict(
        zip(
            _COUNTS,
            (n_words, n_chars, byte_counts["symbol"], is_duplicate, n_repeat_words),
            strict=True,
        )
    )
    line_numbers = nonblank_idx - line_lists.offsets.to_numpy()[text_idx]
    return _Lines(
        text_idx,
        line_numbers,
        counts,
        np.column_stack([features[name] for name in PRIOR_WEIGHTS]),
    )


def _count_byte_kinds(lines: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = flatten_bytes(lines)
    flat_idx = (
        np.repeat(np.arange(len(lines)) * len(_BYTE_KINDS), np.diff(offsets))
        + _KIND_OF_BYTE[data]
    )
    counts = np.bincount(flat_idx, minlength=len(lines) * len(_BYTE_KINDS))
    return dict(zip(_BYTE_KINDS, counts.reshape(-1, len(_BYTE_KINDS)).T, strict=True))


def _count_words(lines: pa.Array, line_to_text: np.ndarray) -> list[np.ndarray]:
    """Count per line: all words, words equal to the previous word, and words in a window repeated within the text."""
    words = split_words(lines)
    text_idx = line_to_text[words.owner]
    word_keys = mix64(text_idx << 32 | words.codes)
    starts, window_hashes = hash_windows(word_keys, text_idx, REPEAT_WINDOW_WORDS)
    is_repeated = np.zeros(len(word_keys), bool)
    is_repeated[
        starts[pd.Series(window_hashes).duplicated(keep=False).to_numpy(), None]
        + np.arange(REPEAT_WINDOW_WORDS)
    ] = True
    adjacent_repeat_lines = words.owner[1:][word_keys[1:] == word_keys[:-1]]
    return [
        np.bincount(line_idx, minlength=len(lines))
        for line_idx in (words.owner, adjacent_repeat_lines, words.owner[is_repeated])
    ]
