"""Two-way matching: two offers match when each one's take accepts the other's give.

Comparing all pairs is quadratic, and so is listing the one-way matches, because popular goods are
given and wanted by a fixed share of all offers. Both directions are therefore joined at once:

1. Offers with the same give and take are deduplicated into one *offer group*.
2. Each take is assigned probes, short n-grams that it requires in order to match (see ``probes``).
3. A group is assigned to a *bucket* for each combination of a probe of its own take and a probe of
   the other side that occurs in its give. Two matching groups always share a bucket.
4. An equi-join on the bucket generates candidates, which are verified against the full patterns.
5. Only the matching groups are joined back to their offers.

Before step 4, the pairs in buckets that are skewed on both sides are counted. Unless that count is small
relative to the input, those buckets are split by pattern into buckets that contain only matches.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from swapmeet.functions.patterns import is_found
from swapmeet.operators.joins import never_broadcast, bloom_prefilter
from swapmeet.operators.pattern_join import prefilter_by_patterns
from swapmeet.operators.probes import (
    count_ngrams,
    required_grams,
    with_probes,
    with_text_ngrams,
)
from swapmeet.workspace import (
    materialize,
    materialize_counted,
    materialize_measured,
    run_concurrently,
)

log = logging.getLogger(__name__)

# A bucket is skewed if it has more than this many offer groups on each side.
MAX_BUCKET_KINDS = 256
# Verifying one pair costs about as much as processing this many rows when splitting skewed buckets.
_ROWS_PER_PAIR = 5
# Approximate number of gives per salted join key in a skewed bucket.
_KINDS_PER_PARTITION = 1024
# Estimated number of offer groups per probe. Only used to size the Bloom filter.
_KINDS_PER_PROBE = 2
# A batch counts as small if the store has at least this many times its rows.
_MIN_STORE_TO_BATCH_RATIO = 20

# The sides of a pair, which are called "a" and "b" in results.
_A, _B = 0, 1


@dataclass(frozen=True)
class MatchRule:
    """The conditions under which two offers match.

    The offers must be equal in the ``same`` columns and differ in the ``different`` columns. These
    conditions are applied to offer groups, so excluded pairs are never expanded to individual offers.

    ``accepts`` returns whether a valid take accepts a give. It may ignore case, but must otherwise
    require the take's literal text to occur in ``searched(give)``.

    Pairs for which ``accepts`` is null do not match. If there are any, a warning is logged and
    ``on_undecided`` is called with the ``give, take`` of the groups whose take caused the null.
    """

    same: tuple[str, ...] = ()
    different: tuple[str, ...] = ()
    accepts: Callable[[Column, Column], Column] = is_found
    searched: Callable[[Column], Column] = lambda give: give
    max_bucket_kinds: int = MAX_BUCKET_KINDS
    on_undecided: Callable[[DataFrame], None] = lambda groups: None

    @property
    def kind_columns(self) -> list[str]:
        return [*self.same, *self.different, "give", "take"]


DEFAULT_MATCH_RULE = MatchRule()


@dataclass(frozen=True)
class OfferIndex:
    """Offers prepared for matching. Static offers can be indexed once and matched many times.

    ``kinds`` is a materialized table of offer groups with the rule's columns, ``copies``, the take's
    ``required`` n-grams and an ``id``. The id is a hash: groups whose ids collide get the same
    candidates and are distinguished by their texts.
    """

    offers: DataFrame
    pairing: MatchRule
    kinds: DataFrame
    kind_count: int

    @classmethod
    def of(
        cls, offers: DataFrame, rule: MatchRule = DEFAULT_MATCH_RULE
    ) -> "OfferIndex":
        """Index rows with ``give`` and ``take``. The input is read again later, so materialize it if expensive."""
        columns = rule.kind_columns
        groups = (
            offers.dropna(subset=columns)
            .groupBy(*columns)
            .agg(count("*").alias("copies"))
            .select(
                "*",
                xxhash64(*columns).alias("id"),
                required_grams(rule.same).alias("required"),
            )
        )
        return cls(offers, rule, *materialize_counted(groups))

    def wanted_by(
        self, queries: "OfferIndex", ngrams: DataFrame | None = None
    ) -> "OfferIndex":
        """Prefilter the index, dropping most groups that no take in the small ``queries`` index accepts.

        ``ngrams`` is the materialized ``extract_give_ngrams`` output for this index, if available.
        """
        groups = prefilter_by_patterns(
            self.kinds, queries.kinds, queries.kind_count, self.pairing.same, ngrams
        )
        return OfferIndex(self.offers, self.pairing, *materialize_counted(groups))


def build_offer_indexes(
    left: DataFrame, right: DataFrame, rule: MatchRule = DEFAULT_MATCH_RULE
) -> list[OfferIndex]:
    """Index two sets of offers concurrently."""
    return run_concurrently(
        left.sparkSession,
        *[partial(OfferIndex.of, offers, rule) for offers in (left, right)],
    )


def match_offers(
    left: DataFrame, right: DataFrame, rule: MatchRule = DEFAULT_MATCH_RULE
) -> DataFrame:
    """Return one row per matching pair of offers from ``left`` and ``right``.

    Both inputs need ``give`` and ``take``. The result holds the two rows as the structs ``a`` and
    ``b``. Duplicate rows produce duplicate matches; null texts and invalid patterns match nothing.
    """
    return match_indexed(*build_offer_indexes(left, right, rule))


def is_small_batch(batch_size: int, store_size: int) -> bool:
    """Return whether the batch is small enough to justify prefiltering the store by its takes."""
    return store_size >= _MIN_STORE_TO_BATCH_RATIO * batch_size


def match_batch(
    batch: DataFrame,
    batch_size: int,
    stored: DataFrame,
    rule: MatchRule = DEFAULT_MATCH_RULE,
    store_size: int | None = None,
) -> DataFrame:
    """Like ``match_offers``, for a batch of known size that may be far smaller than the store.

    A small batch accepts few of the stored gives. With the default predicate, the store is then
    prefiltered in a scan, and only the remaining offers are indexed and shuffled. The store is counted
    unless ``store_size`` is given. An estimate is enough, as it is only used to choose the plan.
    """
    store_size = stored.count() if store_size is None else store_size
    if rule.accepts is not is_found or not is_small_batch(batch_size, store_size):
        return match_offers(batch, stored, rule)
    batch_index = OfferIndex.of(batch, rule)
    prefiltered = materialize(
        prefilter_by_patterns(
            stored, batch_index.kinds, batch_index.kind_count, rule.same
        )
    )
    return match_indexed(batch_index, OfferIndex.of(prefiltered, rule))


def match_indexed(left: OfferIndex, right: OfferIndex) -> DataFrame:
    """Like ``match_offers``, for offers that are already indexed. Both indexes must use the same rule."""
    return _expand_to_offer_pairs(match_offer_groups(left, right), left, right)


def match_within(
    offers: DataFrame, key: str, rule: MatchRule = DEFAULT_MATCH_RULE
) -> DataFrame:
    """Return one row per unordered pair of different offers that match, as structs ``a`` and ``b``.

    The column ``key`` identifies a row; ``a`` is the one with the smaller key.
    """
    index = OfferIndex.of(offers, rule)
    pairs = _expand_to_offer_pairs(match_offer_groups_within(index), index, index)
    a, b = col("a"), col("b")
    in_order = a[key] < b[key]
    # A group that matches itself produces each pair of its offers in both orders.
    same_group = reduce(and_, [a[name] == b[name] for name in rule.kind_columns])
    return pairs.filter(in_order | ~same_group).select(
        when(in_order, a).otherwise(b).alias("a"),
        when(in_order, b).otherwise(a).alias("b"),
    )


def match_offer_groups(left: OfferIndex, right: OfferIndex) -> DataFrame:
    """Return the materialized pairs of matching groups, as structs ``a`` and ``b`` with their texts and ``copies``."""
    rule = left.pairing
    groups = _union_sides(left.kinds, right.kinds)
    ngram_counts = count_ngrams(groups)
    probes = with_probes(groups, ngram_counts, rule.same).select(
        _opposite_side(), col("probe").alias("gram")
    )
    probe_count = (left.kind_count + right.kind_count) // _KINDS_PER_PROBE
    probe_hits = bloom_prefilter(
        _with_ngrams(groups, rule), probes, ["side", "gram"], probe_count
    )
    probe_pairs = with_probes(probe_hits, ngram_counts, rule.same)
    return _verify_candidates(_candidates(probe_pairs, groups, rule), left, right)


def match_offer_groups_within(index: OfferIndex) -> DataFrame:
    """Like ``match_offer_groups`` as a self-join, but return each unordered pair only once."""
    rule, groups = index.pairing, index.kinds
    ngram_counts = count_ngrams(groups)
    probes = with_probes(groups, ngram_counts, rule.same).select(
        col("probe").alias("gram")
    )
    probe_hits = bloom_prefilter(
        _with_ngrams(groups, rule),
        probes,
        ["gram"],
        index.kind_count // _KINDS_PER_PROBE,
    )

    # One group's take n-gram is the other's give n-gram, so comparing the two assigns them to opposite sides.
    take_ngram = col("probe")
    give_ngram = col("gram")
    sides = (
        when(take_ngram < give_ngram, lit([_A]))
        .when(take_ngram > give_ngram, lit([_B]))
        .otherwise(lit([_A, _B]))
    )
    probe_pairs = with_probes(probe_hits, ngram_counts, rule.same).withColumn(
        "side", explode(sides)
    )
    candidates = _candidates(probe_pairs, _union_sides(groups, groups), rule)
    unordered = candidates.select(
        least("a_id", "b_id").alias("a_id"), greatest("a_id", "b_id").alias("b_id")
    )
    # Two groups with colliding ids would still appear in both orders.
    return _verify_candidates(unordered, index, index).filter(col("a") <= col("b"))


def _with_ngrams(groups: DataFrame, rule: MatchRule) -> DataFrame:
    return with_text_ngrams(
        groups.withColumn("give", rule.searched(col("give"))),
        rule.same,
        empty_gram=True,
    )


def _candidates(
    probe_pairs: DataFrame, groups: DataFrame, rule: MatchRule
) -> DataFrame:
    """Return ``a_id, b_id`` for the groups on opposite sides of each bucket, after splitting skewed buckets.

    ``probe_pairs`` has one row per ``probe`` of a group's take and prefiltered ``gram`` of its give.
    """
    # Only a probe shared by many takes, or a long text with a repeated n-gram, can skew a bucket.
    limit = rule.max_bucket_kinds
    within_limit = (col("sharers") <= limit) & (octet_length("give") <= limit)
    may_skew = when(within_limit, False).otherwise(True).alias("may_crowd")
    members, member_count = materialize_counted(
        probe_pairs.select("id", "side", _bucket_key("probe", "gram"), may_skew)
    )

    skewed_buckets, skewed_pair_count = _find_skewed_buckets(
        members.filter("may_crowd"), limit
    )
    members = members.drop("may_crowd")
    if skewed_pair_count * _ROWS_PER_PAIR > member_count:
        rebucketed = _split_by_pattern(
            members.join(skewed_buckets, "bucket"), groups, rule
        )
        members = members.join(skewed_buckets, "bucket", "anti").unionByName(rebucketed)

    a = members.filter(_is_side(_A)).select("bucket", col("id").alias("a_id"))
    b = members.filter(_is_side(_B)).select("bucket", col("id").alias("b_id"))
    return a.join(b, "bucket").drop("bucket")


def _find_skewed_buckets(members: DataFrame, limit: int) -> tuple[DataFrame, float]:
    """Return the buckets with more than ``limit`` members on each side, and their total pair count."""
    sizes = members.groupBy("bucket").agg(
        count_if(_is_side(_A)).alias("a"), count_if(_is_side(_B)).alias("b")
    )
    pair_count = coalesce(F.sum(col("a").cast("double") * col("b")), lit(0.0))
    return materialize_measured(sizes.filter(least("a", "b") > limit), pair_count)


def _split_by_pattern(
    members: DataFrame, groups: DataFrame, rule: MatchRule
) -> DataFrame:
    """Reassign each group to one bucket per opposite take that accepts its give, keyed by both takes.

    A give is tested once against each distinct take in its bucket, however many groups share that take.
    Gives are salted according to the bucket's sizes ``a`` and ``b`` to spread the bucket across tasks.
    """
    texts = groups.filter(col("required").isNotNull()).select(
        "id", "side", "give", "take"
    )
    member_texts = materialize(
        materialize(members.distinct()).join(texts, ["id", "side"])
    )
    opposite_takes = member_texts.select(
        "bucket", "a", "b", _opposite_side(), col("take").alias("opposite_take")
    ).distinct()
    num_salts = ceil(
        when(_is_side(_A), col("a")).otherwise(col("b")) / _KINDS_PER_PARTITION
    )
    replicated_takes = opposite_takes.withColumn(
        "lane", explode(sequence(lit(0), num_salts - 1))
    ).drop("a", "b")
    return materialize(
        member_texts.withColumn("lane", pmod("id", num_salts))
        .join(never_broadcast(replicated_takes), ["bucket", "side", "lane"])
        .filter(_is_true_or_null(rule.accepts(col("opposite_take"), col("give"))))
        .select("id", "side", _bucket_key("take", "opposite_take"))
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, left: OfferIndex, right: OfferIndex
) -> DataFrame:
    """Return the candidates that satisfy the rule and whose full texts match in both directions."""
    pairs = materialize(candidates.distinct())
    rule = left.pairing
    for side, index in _order_join_sides(left, right):
        valid_groups = index.kinds.filter(col("required").isNotNull())
        group = struct("id", *rule.kind_columns, "copies").alias(side)
        pairs = pairs.join(
            valid_groups.select(col("id").alias(f"{side}_id"), group), f"{side}_id"
        )
    a, b = col("a"), col("b")
    conditions = [
        *[a[name] == b[name] for name in rule.same],
        *[a[name] != b[name] for name in rule.different],
    ]
    accept_flags = {
        "a_accepts": rule.accepts(a["take"], b["give"]),
        "b_accepts": rule.accepts(b["take"], a["give"]),
    }
    evaluated = (
        pairs.filter(reduce(and_, conditions, lit(True)))
        .select(a, b)
        .withColumns(accept_flags)
    )
    is_match = col("a_accepts") & col("b_accepts")
    evaluated, undecided_count = materialize_measured(
        evaluated.filter(_is_true_or_null(is_match)), count_if(is_match.isNull())
    )
    if undecided_count:
        log.warning(
            "%d pairs of texts were left unmatched, as their takes could not be searched for safely",
            undecided_count,
        )
        undecided_dfs = [
            evaluated.filter(isnull(f"{side}_accepts")).select(
                f"{side}.give", f"{side}.take"
            )
            for side in "ab"
        ]
        rule.on_undecided(reduce(DataFrame.union, undecided_dfs).distinct())
    return evaluated.filter(is_match).select(a, b)


def _is_true_or_null(condition: Column) -> Column:
    return coalesce(condition, lit(True))


def _expand_to_offer_pairs(
    group_pairs: DataFrame, left: OfferIndex, right: OfferIndex
) -> DataFrame:
    """Expand group pairs into offer pairs. The id is the first join key because it is cheap to sort."""
    pairs = group_pairs.toDF("a_kind", "b_kind")
    columns = left.pairing.kind_columns
    for side, index in _order_join_sides(left, right):
        offers = index.offers.select(
            xxhash64(*columns).alias(f"{side}_id"), struct("*").alias(side)
        )
        group, offer = col(f"{side}_kind"), col(side)
        join_conditions = [
            group["id"] == col(f"{side}_id"),
            *[group[name] == offer[name] for name in columns],
        ]
        pairs = pairs.join(offers, join_conditions)
    return pairs.select("a", "b")


def _order_join_sides(
    left: OfferIndex, right: OfferIndex
) -> list[tuple[str, OfferIndex]]:
    """Return the sides in join order, larger first.

    At the first join Spark still knows the size of the materialized pairs, so it may avoid shuffling that side.
    """
    return sorted([("a", left), ("b", right)], key=lambda side: -side[1].kind_count)


def _union_sides(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.withColumn("side", lit(_A)).union(right.withColumn("side", lit(_B)))


def _is_side(side: int) -> Column:
    return col("side") == side


def _opposite_side() -> Column:
    return when(_is_side(_A), _B).otherwise(_A).alias("side")


def _bucket_key(own_col: str, other_col: str) -> Column:
    """Hash two columns so that a side A row and a side B row with swapped values get the same key."""
    return (
        when(_is_side(_A), xxhash64(own_col, other_col))
        .otherwise(xxhash64(other_col, own_col))
        .alias("bucket")
    )
