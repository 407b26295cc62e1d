"""Deduplicate cumulative snapshots in chat logs and render the conversations for training.

A service that logs every request stores each conversation many times, each time one exchange longer.
A rolling hash over the turns identifies every conversation prefix, and an anti-join drops conversations
that are a prefix of another. Only hashes are shuffled until the remaining conversations are rendered.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    floor,
    greatest,
    lag,
    length,
    lit,
    max_by,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from swapmeet.workspace import materialize

_PART = ["conv_id", "part"]
_TURN_ORDER = ["turn", "digest"]


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening + role + separator + text + closing``. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 4096,
) -> DataFrame:
    """Render conversations from ``conv_id, turn, role, text`` rows, dropping any that is a prefix of another.

    Returns ``conv_id, part, n_turns, text, trained_spans``. Each span is the zero-based ``[start, end)`` range,
    in code points, of a trained-role message and its closing delimiter. Part ``p`` starts at turn number
    ``p * turns_per_part``, so a typical conversation is one row and a very long one is split across several.

    Conversations are compared by their ordered roles and texts, regardless of turn numbers, and the lowest id
    is kept among duplicates. Duplicate rows count once. Turns with the same number are ordered by content digest,
    and null turn numbers sort first. A null text is treated as empty and a null role as ``missing_role``.
    Rows with a null ``conv_id`` are dropped. Other columns are ignored.
    """
    role = coalesce("role", lit(template.missing_role))
    text = coalesce("text", lit(""))
    cleaned = turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        floor(greatest("turn", lit(0)) / turns_per_part).alias("part"),
        "turn",
        role.alias("role"),
        text.alias("text"),
    )
    digests = sort_array(collect_set(struct("turn", _turn_digest())))["digest"]
    parts = materialize(cleaned.groupBy(*_PART).agg(digests.alias("digests")))
    maximal_parts = materialize(
        parts.select(*_PART).join(_maximal_conversations(parts), "conv_id", "semi")
    )
    # Digests do not compress, so recompute them after the single shuffle of the text.
    return _render(
        cleaned.join(maximal_parts, _PART, "semi")
        .repartition(*_PART)
        .select("*", _turn_digest()),
        template,
    )


def _turn_digest() -> Column:
    content = concat_ws(":", length("role"), "role", "text")
    return unhex(substring(sha2(content, 256), 1, 32)).alias("digest")


def _maximal_conversations(parts: DataFrame) -> DataFrame:
    """Return the lowest ``conv_id`` for each turn sequence that is not a prefix of a longer one."""
    with_offsets = _with_part_offset(
        parts, parts.select(*_PART, size("digests").alias("total"))
    )
    turns = with_offsets.select(
        *_PART, "carry", posexplode("digests").alias("place", "digest")
    )
    numbered = turns.withColumn("depth", col("carry") + col("place") + 1)
    hashed = numbered.select(*_PART, "depth", _hash_96("depth", "digest").alias("term"))
    summed = materialize(
        hashed.withColumn(
            "prefix", F.sum("term").over(Window.partitionBy(*_PART).orderBy("depth"))
        )
    )
    prefixes = _with_part_offset(
        summed, summed.groupBy(*_PART).agg(F.sum("term").alias("total"))
    )
    prefixes = prefixes.withColumn("prefix", col("carry") + col("prefix"))

    proper_prefixes = prefixes.select(
        col("depth") - 1, col("prefix") - col("term")
    ).toDF("depth", "prefix")
    full_hashes = prefixes.groupBy("conv_id").agg(
        F.max("depth").alias("depth"), max_by("prefix", "depth").alias("prefix")
    )
    deduped = full_hashes.groupBy("depth", "prefix").agg(
        F.min("conv_id").alias("conv_id")
    )
    return deduped.join(
        proper_prefixes.filter("depth > 0").distinct(), ["depth", "prefix"], "anti"
    ).select("conv_id")


def _with_part_offset(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Add ``carry``, the sum of ``total`` over a conversation's preceding parts.

    Only the per-part totals of a long conversation are shuffled to a single partition.
    """
    preceding_parts = (
        Window.partitionBy("conv_id")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = materialize(
        totals.select(
            *_PART, F.sum("total").over(preceding_parts).alias("carry")
        ).dropna()
    )
    return df.join(offsets, _PART, "left").withColumn(
        "carry", coalesce("carry", lit(0))
    )


def _hash_96(*columns: str) -> Column:
    """Return a 96-bit hash, wide enough to distinguish all prefixes in a corpus while its sums still fit a decimal."""
    return xxhash64(*columns).cast("decimal(19, 0)") * 2**32 + F.hash(*columns)


def _render(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    turn_window = Window.partitionBy("conv_id", "part").orderBy(*_TURN_ORDER)
    turn_key = struct(*_TURN_ORDER)
    deduped = turns.withColumn(
        "repeated", turn_key.eqNullSafe(lag(turn_key).over(turn_window))
    ).filter("NOT repeated")

    body = concat("text", lit(template.closing))
    rendered = concat(lit(template.opening), "role", lit(template.separator), body)
    with_offsets = deduped.withColumn("end", F.sum(length(rendered)).over(turn_window))
    span = struct((col("end") - length(body)).alias("start"), "end")
    sorted_turns = sort_array(collect_list(struct("end", rendered.alias("rendered"))))
    return with_offsets.groupBy("conv_id", "part").agg(
        count("*").alias("n_turns"),
        array_join(sorted_turns["rendered"], "").alias("text"),
        sort_array(
            collect_list(when(col("role") == template.trained_role, span))
        ).alias("trained_spans"),
    )
