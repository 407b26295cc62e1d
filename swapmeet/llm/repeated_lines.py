"""Deduplicate lines across documents, using two Bloom filters to shuffle only candidate duplicates.

One filter tracks hashes seen once and the other hashes seen twice. Both are tables of 64-bit words sized
to the corpus, so they never saturate. Tasks build partial filters; on merge, a bit set in two seen-once
filters is also set in the seen-twice filter. A line whose bits are all set in that filter is a candidate.
Candidates are then compared by exact text, so false positives never affect the result.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    inline,
    lit,
    posexplode,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from swapmeet.llm.arrays import to_list_array, run_starts
from swapmeet.llm.frames import (
    derive_columns,
    document_key,
    join_findings,
    temp_column_name,
)
from swapmeet.operators.joins import join_summary, never_broadcast
from swapmeet.workspace import materialize, materialize_counted

MAX_BROADCAST_WORDS = 1 << 21
# These settings give a false positive rate of about 1 in 200 for lines that occur once.
_LINES_PER_WORD, _BITS_PER_LINE = 4, 4


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = 20,
    min_documents: int = 3,
    keep: Literal["first", "last"] = "first",
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Remove repeated lines from ``text``, and add ``n_lines`` (original count) and ``dropped_lines`` (zero-based).

    A line's key is its text with ASCII whitespace trimmed and A-Z lowercased. If a key has at least ``min_chars``
    code points and occurs under at least ``min_documents`` ids, it is kept only in the document with the lowest
    id (``keep="first"``) or the highest (``"last"``). That document retains all of its occurrences.

    All rows are returned. A null or empty text counts as one empty line and is unchanged. Rows with the same
    id count as one document. Rows with a null id are not counted, but their repeated lines are still removed.
    """
    if min_documents < 2 or keep not in ("first", "last"):
        raise ValueError(
            'min_documents must be at least 2, and keep must be "first" or "last"'
        )
    texts = docs.select(document_key(), "text")
    candidates = never_broadcast(
        materialize(_find_candidate_lines(texts, min_chars, max_broadcast_words))
    )

    doc_id = col("document.doc_id")
    retained_doc_id = F.min(doc_id) if keep == "first" else F.max(doc_id)
    key_stats = candidates.groupBy("key").agg(
        count_distinct(doc_id).alias("holders"), retained_doc_id.alias("keeper")
    )
    duplicates = join_summary(
        candidates, key_stats.filter(col("holders") >= min_documents), ["key"]
    )
    lines_to_drop = duplicates.filter(~doc_id.eqNullSafe(col("keeper")))
    dropped_by_doc = lines_to_drop.groupBy("document").agg(
        sort_array(collect_set("line")).alias("dropped_lines")
    )
    return _without_dropped_lines(join_findings(docs, dropped_by_doc))


def _find_candidate_lines(
    texts: DataFrame, min_chars: int, max_broadcast_words: int
) -> DataFrame:
    """Return ``document, line, key`` for every line with a duplicate key, plus a few false positives."""
    lines = _explode_line_keys(texts, min_chars)
    hashes, n_lines = materialize_counted(lines.drop("key"))
    word_idx = shiftrightunsigned("hash", 6 * _BITS_PER_LINE) % (
        n_lines // _LINES_PER_WORD + 1
    )
    mask = reduce(
        Column.bitwiseOR,
        [_bit_mask(shiftright("hash", 6 * i)) for i in range(_BITS_PER_LINE)],
    )

    filter_entries = hashes.select(
        word_idx.alias("word"), mask.alias("once"), lit(0).cast("long").alias("twice")
    )
    partial_filters = filter_entries.mapInArrow(_merge_filters, filter_entries.schema)
    merged = (
        partial_filters.repartition("word")
        .sortWithinPartitions("word")
        .mapInArrow(_merge_filters, filter_entries.schema)
    )
    seen_twice, n_words = materialize_counted(
        merged.filter(col("twice") != 0).drop("once")
    )

    is_candidate = (word_idx == col("word")) & (col("twice").bitwiseAND(mask) == mask)
    if n_words <= max_broadcast_words:
        return lines.join(broadcast(seen_twice), is_candidate, "semi").drop("hash")
    # The filter is too large to broadcast: join only the hashes to it, then join the matches back to the documents.
    matches = (
        hashes.join(seen_twice, is_candidate, "semi")
        .groupBy("document")
        .agg(collect_set("line").alias("lines"))
    )
    candidate_docs = _with_keys(texts.join(matches, "document"), min_chars)
    candidate_lines = transform(
        "lines", lambda line: struct(line.alias("line"), get("keys", line).alias("key"))
    )
    return candidate_docs.select("document", inline(candidate_lines))


def _explode_line_keys(texts: DataFrame, min_chars: int) -> DataFrame:
    lines = _with_keys(texts, min_chars).select(
        "document", posexplode("keys").alias("line", "key")
    )
    return lines.filter(col("key").isNotNull()).withColumn("hash", xxhash64("key"))


def _with_keys(texts: DataFrame, min_chars: int) -> DataFrame:
    return derive_columns(texts, partial(_line_keys, min_chars), "keys array<string>")


def _line_keys(min_chars: int, texts: pa.Array) -> dict:
    """Compute each line's deduplication key, or null if the key is shorter than ``min_chars``."""
    lines = pc.split_pattern(pc.ascii_lower(texts), "\n")
    keys = pc.ascii_trim_whitespace(lines.flatten())
    meets_min_length = pc.greater_equal(pc.utf8_length(keys), min_chars)
    return {
        "keys": to_list_array(
            pc.if_else(meets_min_length, keys, None), lines.offsets.to_numpy()
        )
    }


def _merge_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge ``word, once, twice`` rows by ``word`` within each batch, or across all batches if the input is sorted."""
    carryover = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*carryover, batch]).sort_by("word")
        word_idx, once, twice = (column.to_numpy() for column in rows.columns)
        starts = run_starts(word_idx)
        bit_counts = np.add.reduceat(
            np.unpackbits(once.view(np.uint8)).reshape(-1, 64), starts, dtype=np.int32
        )
        merged_twice = np.packbits(bit_counts > 1).view(
            np.int64
        ) | np.bitwise_or.reduceat(twice, starts)
        merged = pa.record_batch(
            [word_idx[starts], np.bitwise_or.reduceat(once, starts), merged_twice],
            schema=batch.schema,
        )
        yield merged[:-1]
        carryover = [merged[-1:]]
    yield from carryover


def _without_dropped_lines(docs: DataFrame) -> DataFrame:
    lines_col = temp_column_name()
    dropped_indices = col("dropped_lines")
    retained_indices = array_except(
        sequence(lit(0), size(lines_col) - 1), dropped_indices
    )
    deduplicated_text = array_join(
        transform(retained_indices, lambda line: get(lines_col, line)), "\n"
    )
    output_cols = {
        "text": when(dropped_indices.isNull(), col("text")).otherwise(
            deduplicated_text
        ),
        "dropped_lines": coalesce(dropped_indices, array().cast("array<int>")),
        "n_lines": size(lines_col).cast("long"),
    }
    return (
        docs.withColumn(lines_col, split(coalesce("text", lit("")), "\n"))
        .withColumns(output_cols)
        .drop(lines_col)
    )


def _bit_mask(position: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("long"), position.bitwiseAND(63).cast("int")
    )
