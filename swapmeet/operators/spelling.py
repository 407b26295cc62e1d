"""Find the nearest known text within edit distance 2, using equi-joins on signatures.

Short texts use symmetric deletion: two texts within two edits become equal when at most two
characters are deleted from each. Long texts have too many deletion variants, so they are split into
three segments: two edits leave one segment intact, shifted by at most two positions in the other text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    floor,
    greatest,
    levenshtein,
    lit,
    overlay,
    sequence,
    struct,
    when,
    xxhash64,
)

from swapmeet.operators.joins import never_broadcast, bloom_prefilter

MAX_EDIT_DISTANCE = 2
_MAX_SHORT_TEXT_LENGTH = 32
_NUM_SEGMENTS = MAX_EDIT_DISTANCE + 1


def suggest_spellings(misspellings: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return ``text, suggestion, distance`` for each misspelled ``text`` within ``MAX_EDIT_DISTANCE`` of a known one.

    ``vocabulary`` has the columns ``text`` and ``uses``. Ties are broken by most uses, then lexicographically.
    """
    length, text = F.length("text"), col("text")
    short_signatures = _deletion_signatures(
        misspellings.filter(length <= _MAX_SHORT_TEXT_LENGTH)
    )
    long_signatures = _segment_signatures(
        misspellings.filter(length > _MAX_SHORT_TEXT_LENGTH), reach=0
    )
    query_signatures = short_signatures.select("text", "signature").union(
        long_signatures.select("text", "signature")
    )

    # Texts that differ only in their deleted characters share the edit distance bound implied
    # by those deletions, so only the top-ranked text of each group is needed.
    short_signatures = _deletion_signatures(
        vocabulary.filter(length <= _MAX_SHORT_TEXT_LENGTH + MAX_EDIT_DISTANCE)
    )
    long_signatures = _segment_signatures(
        vocabulary.filter(length > _MAX_SHORT_TEXT_LENGTH - MAX_EDIT_DISTANCE),
        reach=MAX_EDIT_DISTANCE,
    )
    vocabulary_signatures = short_signatures.select(
        "text", "uses", "signature", concat_ws(" ", "first", "second").alias("rivals")
    ).union(long_signatures.select("text", "uses", "signature", "text"))
    sort_key = struct((-col("uses")).alias("rarity"), text.alias("suggestion"))
    top_suggestions = (
        bloom_prefilter(vocabulary_signatures, query_signatures, ["signature"])
        .groupBy("signature", "rivals")
        .agg(F.min(sort_key).alias("best"))
    )

    distance = levenshtein(text, col("best.suggestion"), MAX_EDIT_DISTANCE).alias(
        "distance"
    )
    candidates = never_broadcast(query_signatures).join(top_suggestions, "signature")
    valid_candidates = candidates.select("text", distance, "best.*").filter(
        col("distance") >= 0
    )
    nearest = valid_candidates.groupBy("text").agg(
        F.min(struct("distance", "rarity", "suggestion")).alias("nearest")
    )
    return nearest.select("text", "nearest.suggestion", "nearest.distance")


def _deletion_signatures(texts: DataFrame) -> DataFrame:
    """Hash each text with the characters at ``first`` and an earlier ``second`` deleted; 0 means no deletion."""

    def delete_char(text: Column, position_column: str) -> Column:
        return when(col(position_column) == 0, text).otherwise(
            overlay(text, lit(""), position_column, 1)
        )

    return (
        texts.withColumn("first", explode(sequence(lit(0), F.length("text"))))
        .withColumn("shorter", delete_char(col("text"), "first"))
        .withColumn(
            "second", explode(sequence(lit(0), greatest(col("first") - 1, lit(0))))
        )
        .withColumn("signature", xxhash64(delete_char(col("shorter"), "second")))
    )


def _segment_signatures(texts: DataFrame, reach: int) -> DataFrame:
    """Hash the three segments of each text for every length difference and shift of up to ``reach`` characters."""
    offsets = lit(list(range(-reach, reach + 1)))
    length = F.length("text") + col("stretch")
    width = floor(length / _NUM_SEGMENTS).cast("int")
    start = col("segment") * width + 1 + col("shift")
    return (
        texts.withColumn("stretch", explode(offsets))
        .withColumn("shift", explode(offsets))
        .withColumn("segment", explode(lit(list(range(_NUM_SEGMENTS)))))
        .filter(start >= 1)
        .withColumn(
            "signature", xxhash64(length, "segment", col("text").substr(start, width))
        )
    )
