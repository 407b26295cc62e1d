"""Supply and demand metrics. One-way matches are counted over distinct texts, without enumerating offer pairs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_distinct,
    greatest,
    least,
    lit,
    when,
)

from swapmeet.operators.joins import join_summary, bloom_prefilter
from swapmeet.operators.market import Market, market_terms
from swapmeet.operators.spelling import suggest_spellings
from swapmeet.sources.dataset import Dataset, Inputs
from swapmeet.workspace import materialize, materialize_all, materialize_counted

_PLAIN_TEXT_PATTERN = r"\A[\p{L}0-9 ]++\z"


def pattern_reach(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Measure how many stored offers each take accepts, to find patterns that match nothing or are too broad.

    Returns one row per distinct take with its usage count, its validity, the number of distinct gives
    and offers it accepts, and its ``reach``: accepted offers as a fraction of all offers with a give.
    """
    terms = market_terms(Dataset(spark, inputs).offers.scan(spark))
    total_offers = terms.gives.agg(F.sum("give_uses")).first()[0] or 1
    accepted = terms.pairs.groupBy("take_id").agg(
        F.count("*").alias("gives"), F.sum("give_uses").alias("offers")
    )
    return terms.takes.join(accepted, "take_id", "left").select(
        "take",
        col("take_uses").alias("offers_using"),
        "valid",
        _zero_if_null("gives").alias("gives_accepted"),
        _zero_if_null("offers").alias("offers_accepted"),
        (_zero_if_null("offers") / total_offers).alias("reach"),
    )


def give_supply_demand(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare supply and demand for each distinct give.

    Returns one row per give with its ``supply`` (offers that give it), its distinct supplier count,
    its ``demand`` (offers whose take accepts it), and the ratio of demand to supply.
    """
    offers = Dataset(spark, inputs).offers.scan(spark)
    terms = market_terms(offers)
    demand = terms.pairs.groupBy("give_id").agg(F.sum("take_uses").alias("demand"))
    suppliers = offers.groupBy("give").agg(count_distinct("user_id").alias("suppliers"))
    return (
        terms.gives.join(demand, "give_id", "left")
        .join(suppliers, "give")
        .select(
            "give",
            col("give_uses").alias("supply"),
            "suppliers",
            _zero_if_null("demand").alias("demand"),
            (_zero_if_null("demand") / col("give_uses")).alias("demand_per_offer"),
        )
    )


def explain_unmatched_offers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report why offers have no match with another user's offer.

    Returns each unmatched offer with its ``supply`` (other users' offers that it accepts), its
    ``demand`` (those that accept it), and the first applicable ``reason``: "unusable" (missing
    text or invalid pattern), "no_supply", "no_demand" or "not_mutual".
    """
    market = Market(Dataset(spark, inputs).offers.scan(spark))
    reason = (
        when(col("give_id").isNull() | ~col("valid"), "unusable")
        .when(col("supply") == 0, "no_supply")
        .when(col("demand") == 0, "no_demand")
        .otherwise("not_mutual")
    )
    matched, counts = materialize_all(
        _matched_with_another_user(market.routes()), _count_supply_and_demand(market)
    )
    return (
        market.offers.join(matched, "doc_id", "anti")
        .join(counts, "doc_id", "left")
        .fillna(0, ["supply", "demand"])
        .select("doc_id", "user_id", "supply", "demand", reason.alias("reason"))
    )


def suggest_take_corrections(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Suggest spelling corrections for takes that match nothing, usually because of a typo or letter case.

    Only plain-text takes (letters, digits and spaces) are considered. Returns each one that matches no
    give, with its usage count and the closest plain-text take that has a match, if there is one within
    an edit distance of two. Ties are broken by the higher usage count.
    """
    plain_take = when(col("take").rlike(_PLAIN_TEXT_PATTERN), col("take"))
    terms = market_terms(
        Dataset(spark, inputs).offers.scan(spark).withColumn("take", plain_take)
    )
    matched_ids = terms.pairs.select("take_id", lit(True).alias("found")).distinct()
    takes = materialize(
        terms.takes.join(matched_ids, "take_id", "left").select(
            col("take").alias("text"),
            col("take_uses").alias("uses"),
            col("found").isNotNull().alias("live"),
        )
    )
    matched = takes.filter("live")
    unmatched = takes.filter(~col("live"))
    return unmatched.join(suggest_spellings(unmatched, matched), "text", "left").select(
        col("text").alias("take"),
        col("uses").alias("offers_using"),
        "suggestion",
        "distance",
    )


def _matched_with_another_user(routes: DataFrame) -> DataFrame:
    """Return the ``doc_id`` of offers that have another user's offer on the reverse route.

    Another user is present unless the reverse route's min and max ``user_id`` both equal the offer's own.
    """
    join_keys = ["wants", "has"]
    reversed_keys = [col("has").alias("wants"), col("wants").alias("has")]
    candidates = materialize(_prefilter_reciprocal_routes(materialize(routes)))
    user_bounds = candidates.groupBy(*reversed_keys).agg(
        F.min("user_id").alias("least"), F.max("user_id").alias("most")
    )
    has_other_user = (col("least") != col("user_id")) | (col("most") != col("user_id"))
    return (
        join_summary(candidates, user_bounds, join_keys)
        .filter(has_other_user)
        .select("doc_id")
    )


def _prefilter_reciprocal_routes(routes: DataFrame) -> DataFrame:
    """Drop most routes that have no reverse route.

    The Bloom filter is built from reciprocal routes only, because adding every route would saturate it.
    """
    has = col("has")
    wants = col("wants")
    edge_keys = ["low", "high"]
    edges = routes.withColumns({"low": least(has, wants), "high": greatest(has, wants)})
    is_mutual = (bool_or(has <= wants) & bool_or(has >= wants)).alias("both_ways")
    mutual_edges, count = materialize_counted(
        edges.groupBy(*edge_keys).agg(is_mutual).filter("both_ways").select(*edge_keys)
    )
    return bloom_prefilter(edges, mutual_edges, edge_keys, count).drop(*edge_keys)


def _count_supply_and_demand(market: Market) -> DataFrame:
    """Return ``doc_id, supply, demand``: each offer's one-way match counts, excluding offers of the same user."""
    supply = market.accepted.groupBy("take_id").agg(F.sum("give_uses").alias("supply"))
    demand = market.accepted.groupBy("give_id").agg(F.sum("take_uses").alias("demand"))
    totals = join_summary(
        join_summary(market.offers, supply, ["take_id"], "left"),
        demand,
        ["give_id"],
        "left",
    )

    join_keys = ["channel", "user_id"]
    take_side = market.offers.join(
        market.channels.of_takes, "take_id"
    ).withColumnRenamed("wants", "channel")
    take_side, take_count = materialize_counted(take_side.select("doc_id", *join_keys))
    give_side = market.offers.join(
        market.channels.of_gives, "give_id"
    ).withColumnRenamed("has", "channel")
    give_side = materialize(
        bloom_prefilter(
            give_side.select("doc_id", *join_keys), take_side, join_keys, take_count
        )
    )

    def compute_same_user_adjustment(
        offers: DataFrame, counterparts: DataFrame, metric: str
    ) -> DataFrame:
        return join_summary(
            offers,
            counterparts.groupBy(*join_keys).agg((-F.count("*")).alias(metric)),
            join_keys,
        )

    return (
        totals.unionByName(
            compute_same_user_adjustment(take_side, give_side, "supply"),
            allowMissingColumns=True,
        )
        .unionByName(
            compute_same_user_adjustment(give_side, take_side, "demand"),
            allowMissingColumns=True,
        )
        .groupBy("doc_id")
        .agg(F.sum("supply").alias("supply"), F.sum("demand").alias("demand"))
    )


def _zero_if_null(column_name: str) -> Column:
    return coalesce(column_name, lit(0))
