"""Join regex patterns to the texts that they match, without a full cross join.

An equi-join on the patterns' probes (see ``probes``) generates candidates, which are verified against
the full pattern. Only an alternative with no required literal characters, such as ``.*`` or
``\\d{4}``, is tested against every distinct text, and only once however many patterns share it.
"""

import logging
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from swapmeet.functions.patterns import is_found, needs_guard
from swapmeet.functions.syntax import split_alternatives
from swapmeet.operators.joins import never_broadcast, bloom_prefilter
from swapmeet.operators.probes import (
    ALL_NGRAM_SIZES,
    NGRAM_SIZES,
    count_ngrams,
    has_required_ngrams,
    required_grams,
    with_probes,
    with_text_ngrams,
)
from swapmeet.workspace import materialize, materialize_measured, run_concurrently

log = logging.getLogger(__name__)

# Up to this many patterns without literal text are inlined as query constants, which Spark compiles once.
MAX_CONSTANT_PATTERNS = 64
_PARTITIONS_PER_CORE = 4
# A false positive on any of a text's dozens of n-grams keeps the text, so oversize the Bloom filter.
_FILTER_CAPACITY_PER_PROBE = 32


class PatternJoinResult(NamedTuple):
    """The materialized inputs, with a ``valid`` flag added to ``takes``, and their matching pairs.

    ``undecided`` has the same schema as ``pairs`` and holds the pairs that could not be evaluated safely.
    """

    takes: DataFrame
    gives: DataFrame
    pairs: DataFrame
    undecided: DataFrame


def join_patterns(
    takes: DataFrame,
    gives: DataFrame,
    max_constant_patterns: int = MAX_CONSTANT_PATTERNS,
) -> PatternJoinResult:
    """Join distinct patterns to the distinct texts that they match.

    ``takes`` has ``take_id, take`` and ``gives`` has ``give_id, give``, without nulls. Additional
    columns are passed through. Ids replace the texts while n-grams are shuffled; they may be
    hashes, since every candidate is verified against its texts.
    """
    # The flag is null for an invalid pattern, so both predicates exclude it.
    indexable = col("worded")
    unindexable = ~col("worded")
    annotated = takes.withColumn("required", required_grams()).withColumn(
        "worded", has_required_ngrams(col("required"))
    )
    guarded = indexable.isNotNull() & needs_guard(col("take"))
    (patterns, (indexable_count, unindexable_count, guarded_count)), texts = (
        run_concurrently(
            takes.sparkSession,
            lambda: materialize_measured(
                annotated, struct(*map(count_if, (indexable, unindexable, guarded)))
            ),
            lambda: materialize(gives),
        )
    )

    columns = [*takes.columns, *gives.columns, "decided"]
    pairs = _join_by_probes(patterns.filter(indexable), indexable_count, texts).select(
        *columns
    )
    if unindexable_count:
        remaining = patterns.filter(unindexable).select(*takes.columns)
        can_inline = unindexable_count <= max_constant_patterns
        extra_pairs = (
            _match_constant_patterns(remaining, texts)
            if can_inline
            else _join_by_alternatives(remaining, texts, max_constant_patterns)
        )
        pairs = pairs.union(extra_pairs.select(*columns))

    # Only a guarded search can produce an undecided result.
    undecided = pairs.limit(0)
    if guarded_count:
        evaluated, undecided_count = materialize_measured(
            pairs, count_if(~col("decided"))
        )
        pairs = evaluated.filter("decided")
        undecided = evaluated.filter(~col("decided"))
        if undecided_count:
            log.warning(
                "%d pairs of texts were left out, as their takes could not be searched for safely",
                undecided_count,
            )
    flagged_takes = patterns.select(
        *takes.columns, indexable.isNotNull().alias("valid")
    )
    return PatternJoinResult(
        flagged_takes, texts, pairs.drop("decided"), undecided.drop("decided")
    )


def extract_give_ngrams(offers: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """Return one row per ``gram`` of each give, with a hash of that give."""
    return with_text_ngrams(_with_give_hash(offers), scope).select("_digest", "gram")


def prefilter_by_patterns(
    offers: DataFrame,
    patterns: DataFrame,
    pattern_count: int,
    scope: tuple[str, ...] = (),
    ngrams: DataFrame | None = None,
) -> DataFrame:
    """Drop most offers whose ``give`` matches none of the patterns, without shuffling the offers.

    ``patterns`` is a materialized table with ``take`` and its ``required`` n-grams for the scope. A
    matching offer is always kept. This is worthwhile when there are few patterns and many offers.
    Pass ``ngrams`` to reuse the offers' materialized ``extract_give_ngrams`` output.
    """
    indexable = has_required_ngrams(col("required"))
    predicates = _build_match_predicates(
        patterns.filter(~indexable)
        .select("take")
        .distinct()
        .limit(MAX_CONSTANT_PATTERNS + 1)
    )
    if len(predicates) > MAX_CONSTANT_PATTERNS:
        return offers

    probes = with_probes(patterns, count_ngrams(patterns), scope).select(
        col("probe").alias("gram")
    )
    hashed_offers = _with_give_hash(offers)
    ngrams = extract_give_ngrams(offers, scope) if ngrams is None else ngrams
    candidate_hashes = bloom_prefilter(
        ngrams, probes, ["gram"], _FILTER_CAPACITY_PER_PROBE * pattern_count
    ).select("_digest")
    if predicates:
        accepted_or_undecided = coalesce(reduce(or_, predicates.values()), lit(True))
        candidate_hashes = candidate_hashes.union(
            hashed_offers.filter(accepted_or_undecided).select("_digest")
        )
    return bloom_prefilter(hashed_offers, candidate_hashes, ["_digest"]).drop("_digest")


def _with_give_hash(offers: DataFrame) -> DataFrame:
    return offers.withColumn("_digest", xxhash64("give"))


def _evaluate_candidates(pairs: DataFrame) -> DataFrame:
    """Return the matching pairs, flagged as ``decided``, and the pairs whose result is unknown."""
    # Exploding the result stops the optimizer from evaluating the regex twice, for the filter and for the flag.
    evaluated = pairs.withColumn(
        "decided", explode(array(is_found(col("take"), col("give"))))
    )
    return evaluated.filter(coalesce("decided", lit(True))).withColumn(
        "decided", isnotnull("decided")
    )


def _join_by_probes(
    takes: DataFrame,
    take_count: int,
    gives: DataFrame,
    sizes: tuple[int, ...] = NGRAM_SIZES,
) -> DataFrame:
    # Join the gives last to avoid shuffling a long text once per candidate.
    candidates = (
        _candidates(takes, take_count, gives, sizes)
        .join(takes, "take_id")
        .join(gives, "give_id")
    )
    return _evaluate_candidates(candidates)


def _candidates(
    takes: DataFrame, take_count: int, gives: DataFrame, sizes: tuple[int, ...]
) -> DataFrame:
    probes = with_probes(takes, count_ngrams(takes)).select(
        "take_id", col("probe").alias("gram")
    )
    ngrams = bloom_prefilter(
        with_text_ngrams(gives, sizes=sizes), probes, ["gram"], take_count
    )
    return (
        ngrams.select("give_id", "gram")
        .distinct()
        .join(probes, "gram")
        .select("take_id", "give_id")
        .distinct()
    )


def _join_by_alternatives(
    takes: DataFrame, gives: DataFrame, max_constant_patterns: int
) -> DataFrame:
    """Match each distinct alternative using n-grams as short as one byte, then join back to its patterns."""
    take_alternatives = materialize(
        takes.withColumn("alternative", explode(split_alternatives(col("take"))))
    )
    deduplicated = (
        take_alternatives.select(col("alternative").alias("take"))
        .distinct()
        .withColumn("take_id", xxhash64("take"))
    )
    indexable = has_required_ngrams(col("required"))
    alternatives, (indexable_count, unindexable_count) = materialize_measured(
        deduplicated.withColumn("required", required_grams(sizes=ALL_NGRAM_SIZES)),
        struct(count_if(indexable), count_if(~indexable)),
    )
    matches = _join_by_probes(
        alternatives.filter(indexable), indexable_count, gives, ALL_NGRAM_SIZES
    ).drop("required")
    if unindexable_count:
        match_all_texts = (
            _match_constant_patterns
            if unindexable_count <= max_constant_patterns
            else _lane_by_lane
        )
        matches = matches.unionByName(
            match_all_texts(alternatives.filter(~indexable).drop("required"), gives)
        )
    accepted = matches.select(
        col("take").alias("alternative"), *gives.columns, "decided"
    )
    per_pair = (
        never_broadcast(accepted)
        .join(take_alternatives, "alternative")
        .groupBy(*takes.columns, *gives.columns)
    )
    return per_pair.agg(bool_or("decided").alias("decided"))


def _match_constant_patterns(few_takes: DataFrame, gives: DataFrame) -> DataFrame:
    """Evaluate a bounded number of inlined patterns against every text, without a shuffle."""
    predicates = _build_match_predicates(few_takes).items()
    results = array(
        *[
            struct(lit(take).alias("take"), is_match.alias("found"))
            for take, is_match in predicates
        ]
    )
    evaluated = gives.withColumn("verdicts", results).select(
        *gives.columns, inline("verdicts")
    )
    pairs = (
        evaluated.filter(coalesce("found", lit(True)))
        .withColumn("decided", isnotnull("found"))
        .drop("found")
    )
    return pairs.join(broadcast(few_takes), "take")


def _build_match_predicates(few_takes: DataFrame) -> dict[str, Column]:
    """Collect a bounded number of valid takes and map each to a match predicate on ``give``."""
    give = col("give")
    take_rows = few_takes.select("take", needs_guard(col("take"))).collect()
    return {
        take: is_found(lit(take), give) if guarded else give.rlike(take)
        for take, guarded in take_rows
    }


def _lane_by_lane(takes: DataFrame, gives: DataFrame) -> DataFrame:
    """Salt the texts evenly and replicate the patterns to every salt, evaluating all pairs in a join that can spill."""
    num_salts = (
        _PARTITIONS_PER_CORE * gives.sparkSession.sparkContext.defaultParallelism
    )
    salted_gives = gives.withColumn(
        "lane", pmod(F.hash("give_id"), lit(num_salts))
    ).repartition(num_salts, "lane")
    replicated_takes = takes.withColumn(
        "lane", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    candidates = salted_gives.join(never_broadcast(replicated_takes), "lane").drop(
        "lane"
    )
    return _evaluate_candidates(candidates)
