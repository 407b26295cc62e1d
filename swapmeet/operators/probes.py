"""N-gram blocking keys for equi-joining regex patterns to candidate texts.

An n-gram is a short byte sequence in case-folded text. Each alternative of a pattern requires some
literal text (see ``functions.literals``), and one of its n-grams becomes the alternative's join key,
or *probe*: a text that contains none of a pattern's probes cannot match. The probe is the n-gram
required by the fewest other patterns, so ``acme.*bicycle`` is keyed on the rare ``acme`` rather
than the common ``bicycle``.

An alternative without literal text, such as ``\\d{4}``, gets the empty n-gram, which is in every text.
Each n-gram is encoded as a bigint holding its size and a hash. A hash collision can only add a
candidate, and every candidate is verified. Nothing here shuffles the patterns or the texts.

Where a function takes a ``scope``, the values of those columns are hashed into each n-gram, so a
pattern only joins to texts with the same values. The two large expressions are cached because a
service needs them for every batch.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    flatten,
    forall,
    get,
    least,
    length,
    lit,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    transform,
    when,
    xxhash64,
)

from swapmeet.functions.literals import fold_case, extract_literal_outlines, pieces
from swapmeet.functions.patterns import is_valid

# In bytes. Each size is at most twice the previous one, so two n-grams cover a literal of up to 48 bytes.
NGRAM_SIZES = (3, 6, 8, 12, 24)
# Adds sizes for short patterns such as ``tv``. They produce about 50% more n-grams, so use them only where needed.
ALL_NGRAM_SIZES = (1, 2, *NGRAM_SIZES)
_HASH_BITS = 56
# N-grams of each size share 2**15 counters, which bounds the broadcast. Collisions only affect probe selectivity.
_COUNTER_BITS = 15
# Any required n-gram is a correct probe. The longest few are compared to find a selective one.
_MAX_PROBE_CANDIDATES = 4


@cache
def required_grams(
    scope: tuple[str, ...] = (), sizes: tuple[int, ...] = NGRAM_SIZES
) -> Column:
    """Return the required n-grams for each alternative of ``take``, longest first, or null for an invalid pattern."""

    def hash_prefix_and_suffix(literal: Column) -> Column:
        size = coalesce(
            *[when(length(literal) >= size, size) for size in reversed(sizes)]
        )
        return array(
            _hash_ngram(literal.substr(lit(1), size), size, scope),
            _hash_ngram(literal.substr(-size, size), size, scope),
        )

    def extract_ngrams(outline: Column) -> Column:
        ngrams = flatten(transform(pieces(outline, sizes[0]), hash_prefix_and_suffix))
        return sort_array(array_distinct(ngrams), asc=False)

    take = col("take")
    return when(
        is_valid(take), transform(extract_literal_outlines(take), extract_ngrams)
    )


def has_required_ngrams(required_ngrams: Column) -> Column:
    """Return whether every alternative requires at least one n-gram, or null for an invalid pattern."""
    return forall(required_ngrams, lambda ngrams: F.size(ngrams) > 0)


def with_text_ngrams(
    df: DataFrame,
    scope: tuple[str, ...] = (),
    empty_gram: bool = False,
    sizes: tuple[int, ...] = NGRAM_SIZES,
) -> DataFrame:
    """Explode the full ``give`` text into one ``gram`` row per size and position, optionally with the empty n-gram."""
    text = col("_bytes")
    size = col("_size")
    start = col("_start")
    last_start = when(size == 0, 1).otherwise(length(text) - size + 1)
    return (
        df.select("*", fold_case(col("give")).cast("binary").alias("_bytes"))
        .select(
            "*", explode(lit([0, *sizes] if empty_gram else [*sizes])).alias("_size")
        )
        .select(
            "*",
            explode(when(last_start >= 1, sequence(lit(1), last_start))).alias(
                "_start"
            ),
        )
        .select(
            *df.columns,
            _hash_ngram(text.substr(start, size), size, scope).alias("gram"),
        )
    )


def count_ngrams(patterns: DataFrame) -> DataFrame:
    """Count the n-grams in ``required``, returning a bounded broadcast table of ``counter, sharers, cost``."""
    ngrams = patterns.select(explode(flatten("required")).alias("gram"))
    counts = ngrams.groupBy(_counter_index(col("gram")).alias("counter")).agg(
        count("*").alias("sharers")
    )
    # Penalize short n-grams: they occur in many more texts than their frequency among the patterns suggests.
    size = shiftright("counter", _COUNTER_BITS)
    return broadcast(counts.withColumn("cost", col("sharers") / F.pow(size, 4)))


def with_probes(
    df: DataFrame, ngram_counts: DataFrame, scope: tuple[str, ...] = ()
) -> DataFrame:
    """Return one row per alternative in ``required`` with its ``probe``, chosen deterministically from the counts.

    ``sharers`` is an upper bound on the number of counted alternatives with that probe, or null for the empty n-gram.
    """
    join_conditions, probe_columns = _build_probe_selection(scope)
    alternatives = df.select("*", explode("required").alias("_grams"))
    for name, condition in join_conditions.items():
        alternatives = alternatives.join(ngram_counts.alias(name), condition, "left")
    return alternatives.select(*df.columns, *probe_columns)


@cache
def _build_probe_selection(
    scope: tuple[str, ...],
) -> tuple[dict[str, Column], list[Column]]:
    """Build the join conditions that look up each candidate's count, and the columns that select the cheapest."""
    candidates = {
        f"_option{index}": get("_grams", index)
        for index in range(_MAX_PROBE_CANDIDATES)
    }
    join_conditions = {
        name: _counter_index(ngram) == col(f"{name}.counter")
        for name, ngram in candidates.items()
    }
    min_cost = least(*[f"{name}.cost" for name in candidates])
    is_cheapest = {name: col(f"{name}.cost") == min_cost for name in candidates}
    empty_gram = _hash_ngram(lit(b""), lit(0), scope)
    probe = coalesce(
        *[when(is_cheapest[name], ngram) for name, ngram in candidates.items()],
        empty_gram,
    )
    probe_frequency = coalesce(
        *[when(is_cheapest[name], col(f"{name}.sharers")) for name in candidates]
    )
    return join_conditions, [probe.alias("probe"), probe_frequency.alias("sharers")]


def _hash_ngram(content: Column, size: Column, scope: tuple[str, ...]) -> Column:
    digest = shiftrightunsigned(xxhash64(*scope, content), 64 - _HASH_BITS)
    return shiftleft(size.cast("bigint"), _HASH_BITS).bitwiseOR(digest)


def _counter_index(ngram: Column) -> Column:
    return shiftright(ngram, _HASH_BITS - _COUNTER_BITS)
