"""Matching variants: case-insensitive matching and top-N matches per offer."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    concat_ws,
    desc_nulls_last,
    lit,
    nullif,
)

from swapmeet.functions.patterns import is_found, is_found_ignoring_case
from swapmeet.functions.text import normalize_whitespace
from swapmeet.operators.joins import join_summary
from swapmeet.operators.matching import (
    MatchRule,
    build_offer_indexes,
    match_offers,
    match_offer_groups,
)
from swapmeet.operators.ordered import first_rows
from swapmeet.operators.records import decode_records
from swapmeet.schemas import OFFER, RECORD_KEY
from swapmeet.sources.dataset import Dataset, Inputs
from swapmeet.workspace import materialize

_TEXT_COLUMNS = ["give", "take"]
_STORED_TEXT_COLUMNS = ["db_give", "db_take"]


def match_ignoring_case(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Match offers ignoring case and extra whitespace, and flag which pairs the strict rule misses.

    Returns one row per offer topic record and stored offer that match under either rule, with
    both guids and whether they match under the ``strict`` rule.
    """
    data = Dataset(spark, inputs)
    incoming = materialize(decode_records(data.offer_topic.read(spark), OFFER))
    # This rule also finds pairs that match only strictly one way and only leniently the other; they are dropped below.
    combined_rule = MatchRule(
        accepts=_is_strict_or_lenient_match, searched=_concat_whitespace_variants
    )
    return (
        match_offers(incoming, data.offers.scan(spark), combined_rule)
        .withColumn("strict", _is_mutual_match(is_found))
        .filter(col("strict") | _is_mutual_match(_is_lenient_match))
        .select(
            "a.msg_partition",
            "a.msg_offset",
            "b.doc_id",
            col("a.offerGuid").alias("streamOfferGuid"),
            col("b.offer_guid").alias("dbOfferGuid"),
            "strict",
        )
    )


def top_matches_per_offer(
    spark: SparkSession, inputs: Inputs, keep: int = 3
) -> DataFrame:
    """Find each incoming offer's most recently updated matches from other users, with the total match count.

    Returns up to ``keep`` rows per record with a valid user: the ``match_rank``, the stored offer, and
    the number of ``candidates`` before the limit. Distinct texts are matched before joining back to
    individual offers, so matches beyond the limit are counted but never materialized.
    """
    data = Dataset(spark, inputs)
    records = materialize(
        decode_records(data.offer_topic.read(spark), OFFER).filter(col("userId") > 0)
    )
    stored = data.offers.scan(spark)
    group_matches = match_offer_groups(*build_offer_indexes(records, stored))
    text_matches = group_matches.select(
        "a.give",
        "a.take",
        col("b.give").alias("db_give"),
        col("b.take").alias("db_take"),
    )
    renamed = stored.withColumnsRenamed(dict(zip(_TEXT_COLUMNS, _STORED_TEXT_COLUMNS)))
    candidates = materialize(
        join_summary(
            renamed,
            text_matches.select(*_STORED_TEXT_COLUMNS).distinct(),
            _STORED_TEXT_COLUMNS,
            "semi",
        )
    )

    latest_per_stored_text = _shortlist_latest_offers(
        candidates, _STORED_TEXT_COLUMNS, keep
    )
    shortlist = _shortlist_latest_offers(
        join_summary(text_matches, latest_per_stored_text, _STORED_TEXT_COLUMNS),
        _TEXT_COLUMNS,
        keep,
    )
    with_counts = _with_candidate_count(records, text_matches, candidates)
    other_user_matches = join_summary(with_counts, shortlist, _TEXT_COLUMNS).filter(
        col("user_id") != col("userId")
    )
    top_matches = first_rows(
        other_user_matches, RECORD_KEY, _latest_first_order(), keep, "match_rank"
    )
    return top_matches.select(
        *RECORD_KEY, "match_rank", "doc_id", "offer_guid", "user_id", "candidates"
    )


def _is_lenient_match(take: Column, give: Column) -> Column:
    return is_found_ignoring_case(take, normalize_whitespace(give))


def _is_strict_or_lenient_match(take: Column, give: Column) -> Column:
    """Check both rules, since normalization can break a strict match, e.g. if a pattern requires an extra space."""
    return is_found(take, give) | _is_lenient_match(take, give)


def _concat_whitespace_variants(give: Column) -> Column:
    return concat_ws("\n", give, nullif(normalize_whitespace(give), give))


def _is_mutual_match(accepts: Callable[[Column, Column], Column]) -> Column:
    return accepts(col("a.take"), col("b.give")) & accepts(col("b.take"), col("a.give"))


def _with_candidate_count(
    records: DataFrame, text_matches: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Add ``candidates``: the number of stored offers matching a record's texts, excluding those of the same user."""
    text_counts = candidates.groupBy(*_STORED_TEXT_COLUMNS).count()
    totals = (
        join_summary(text_matches, text_counts, _STORED_TEXT_COLUMNS)
        .groupBy(*_TEXT_COLUMNS)
        .agg(F.sum("count").alias("in_all"))
    )

    user_text_keys = [*_TEXT_COLUMNS, "userId"]
    user_text_counts = candidates.groupBy(
        *_STORED_TEXT_COLUMNS, col("user_id").alias("userId")
    ).count()
    user_text_matches = (
        records.select(*user_text_keys).distinct().join(text_matches, _TEXT_COLUMNS)
    )
    same_user_counts = (
        join_summary(
            user_text_matches, user_text_counts, [*_STORED_TEXT_COLUMNS, "userId"]
        )
        .groupBy(*user_text_keys)
        .agg(F.sum("count").alias("own"))
    )

    with_counts = join_summary(
        join_summary(records, totals, _TEXT_COLUMNS),
        same_user_counts,
        user_text_keys,
        "left",
    )
    return with_counts.withColumn("candidates", col("in_all") - coalesce("own", lit(0)))


def _shortlist_latest_offers(
    offers: DataFrame, keys: list[str], keep: int
) -> DataFrame:
    """Return enough offers per key to still contain the latest ``keep`` after excluding any single user."""
    latest_per_user = first_rows(
        offers, [*keys, "user_id"], _latest_first_order(), keep, "rank"
    )
    return first_rows(
        latest_per_user, keys, _latest_first_order(), 2 * keep, "rank"
    ).drop("rank")


def _latest_first_order() -> list[Column]:
    return [desc_nulls_last("updated_at"), asc("doc_id")]
