"""Join helpers for large inputs with hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

# Maximum size of a broadcast Bloom filter in 64-bit words, regardless of the input size.
MAX_SIEVE_WORDS = 1 << 21
_KEYS_PER_WORD = 4


def bloom_prefilter(
    rows: DataFrame,
    build_df: DataFrame,
    keys: Sequence[str],
    expected_keys: int | None = None,
) -> DataFrame:
    """Drop most rows whose keys are not in ``build_df``, without shuffling ``rows``.

    Use before a highly selective join. The keys of ``build_df`` are hashed into a Bloom filter of
    bounded size, which is broadcast. There are no false negatives. False positives increase as the
    filter fills up and are left for the join to remove. Passing ``expected_keys`` keeps the filter
    no larger than necessary, which speeds up lookups.
    """
    num_words = (
        MAX_SIEVE_WORDS
        if expected_keys is None
        else min(expected_keys // _KEYS_PER_WORD + 1, MAX_SIEVE_WORDS)
    )
    digest = xxhash64(*keys)
    word_index = shiftrightunsigned(digest, 24) % num_words
    mask = (
        _bit_mask(digest)
        .bitwiseOR(_bit_mask(shiftright(digest, 6)))
        .bitwiseOR(_bit_mask(shiftright(digest, 12)))
    )
    bitmap = build_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_marks")
    )
    might_contain = (word_index == col("_word")) & (
        col("_marks").bitwiseAND(mask) == mask
    )
    return rows.join(broadcast(bitmap), might_contain, "semi")


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate on the same keys, allowing a hot key to be split across tasks.

    A plain join runs in the aggregate's own stage, where adaptive execution cannot split a skewed
    partition. Null-safe key comparison forces a separate shuffle on both sides of the join.
    """
    renamed = summary.withColumnsRenamed({key: f"_summary_{key}" for key in keys})
    join_conditions = [col(key).eqNullSafe(col(f"_summary_{key}")) for key in keys]
    return rows.join(renamed, join_conditions, how).drop(
        *[f"_summary_{key}" for key in keys]
    )


def never_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join. Use for exploded rows, which Spark estimates at their pre-explode size."""
    return rows.hint("merge")


def _bit_mask(position: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("bigint"), position.bitwiseAND(63).cast("int")
    )
