"""Graph analysis of goods, with an edge from A to B if some offer gives B in exchange for A."""

from itertools import accumulate, count

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, coalesce, col, desc, lit

from swapmeet.operators.joins import join_summary
from swapmeet.operators.market import Market
from swapmeet.sources.dataset import Dataset, Inputs
from swapmeet.workspace import (
    materialize,
    materialize_all,
    materialize_counted,
    run_concurrently,
)

_STEPS_PER_MATERIALIZATION = 5
# Broadcasting an id and an amount for this many channels takes 16 MB.
MAX_BROADCAST_CHANNELS = 1_000_000
# Sentinel channel containing all goods, used for offers that accept nothing. No real channel has this id.
_ALL_GOODS = -1


def trade_chain_hops(
    spark: SparkSession, inputs: Inputs, start: str | None = None
) -> DataFrame:
    """Find all goods reachable from a starting good through a chain of swaps.

    ``start`` defaults to the most frequently offered good, but does not have to appear in any offer.
    Returns each reachable good with the minimum number of ``swaps`` and the first offer that gives it at that depth.
    """
    stored = Dataset(spark, inputs).offers.scan(spark)
    if start is None:
        market = Market(stored)
        origin = market.gives.orderBy(desc("give_uses"), "give").limit(1)
    else:
        seed_offer = spark.range(1).select(lit(start).alias("give"))
        market = Market(stored.unionByName(seed_offer, allowMissingColumns=True))
        origin = market.gives.filter(col("give") == start)
    return (
        _find_reachable_goods(market, origin)
        .join(market.gives, "give_id")
        .select("give", "swaps", "via_doc_id")
    )


def rank_goods_by_desire(
    spark: SparkSession, inputs: Inputs, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank goods with PageRank: a good ranks high if the owners of high-ranking goods would swap for it.

    In each of the ``steps`` iterations, a good splits its score among its offers, and each offer splits
    its share among the goods it accepts, or among all goods if it accepts none. Returns each distinct
    give with its ``score``; the scores sum to 1.
    """
    market = Market(Dataset(spark, inputs).offers.scan(spark))
    num_goods = max(market.gives.count(), 1)
    base_score = (1 - damping) / num_goods
    all_goods = market.gives.select(
        "give_id", lit(_ALL_GOODS).cast("long").alias("has")
    )
    give_channels = market.channels.of_gives.union(all_goods)
    weights = materialize(_compute_transition_weights(market, num_goods))

    # Every good in a channel gets the same contribution from it, so the iteration tracks one value per channel.
    # Edges are range-partitioned by target, so each iteration does most of its aggregation before the shuffle.
    by_route = (
        give_channels.join(weights, "give_id")
        .repartitionByRange("wants", "has")
        .groupBy("wants", "has")
    )
    edges, (in_weights, channel_count) = run_concurrently(
        spark,
        lambda: materialize(by_route.agg(F.sum("share").alias("share"))),
        lambda: materialize_counted(
            weights.groupBy("wants").agg(F.sum("share").alias("share"))
        ),
    )

    # Broadcast the amounts of hot (high-degree) channels. Shuffle the rest to the partitions that hold their edges.
    broadcast_all = channel_count <= MAX_BROADCAST_CHANNELS
    if broadcast_all:
        in_weights = in_weights.withColumn("busy", lit(True))
        cold_edges = None
    else:
        in_weights, edges, cold_edges = _split_by_load(in_weights, edges)

    weight, is_hot = col("share"), col("busy")
    amounts = in_weights.select(
        col("wants").alias("has"), (weight / num_goods).alias("amount"), is_hot
    )
    base_contributions = in_weights.select(
        "wants", (weight * base_score).alias("amount"), is_hot
    )
    try:
        for step in range(1, steps):
            joined = edges.join(broadcast(amounts.filter(is_hot)), "has")
            if not broadcast_all:
                joined = joined.unionByName(
                    cold_edges.join(amounts.filter(~is_hot), "has")
                )
            contributions = base_contributions.union(
                joined.select("wants", weight * col("amount") * damping, lit(False))
            )
            amounts = (
                contributions.groupBy("wants")
                .agg(F.sum("amount"), bool_or(is_hot))
                .toDF("has", "amount", "busy")
            )
            if not broadcast_all or step % _STEPS_PER_MATERIALIZATION == 0:
                amounts = materialize(amounts)
    finally:
        if not broadcast_all:
            cold_edges.unpersist()

    give_amounts = (
        give_channels.join(broadcast(amounts), "has")
        if broadcast_all
        else join_summary(give_channels, amounts, ["has"])
    )
    give_totals = give_amounts.groupBy("give_id").agg(F.sum("amount").alias("amount"))
    score = base_score + damping * coalesce("amount", lit(0.0))
    return market.gives.join(give_totals, "give_id", "left").select(
        "give", score.alias("score")
    )


def _find_reachable_goods(market: Market, origin: DataFrame) -> DataFrame:
    """Return ``give_id, swaps, via_doc_id`` from a breadth-first search with one join pass per swap."""
    offers_by_channel = market.offers.dropna(subset="give_id").join(
        market.channels.of_takes, "take_id"
    )
    give_channels = market.channels.of_gives
    edges, frontier = materialize_all(
        offers_by_channel.groupBy("wants", "give_id").agg(
            F.min("doc_id").alias("doc_id")
        ),
        origin.select(
            "give_id", lit(0).alias("swaps"), lit(None).cast("long").alias("via_doc_id")
        ),
    )
    visited = frontier
    for depth in count(1):
        channels = (
            give_channels.join(frontier, "give_id", "semi")
            .select(col("has").alias("wants"))
            .distinct()
        )
        frontier, frontier_size = materialize_counted(
            join_summary(edges, channels, ["wants"], "semi")
            .groupBy("give_id")
            .agg(lit(depth).alias("swaps"), F.min("doc_id").alias("via_doc_id"))
            .join(visited, "give_id", "anti")
        )
        if frontier_size == 0:
            return visited
        visited = visited.union(frontier)
        if depth % _STEPS_PER_MATERIALIZATION == 0:
            visited = materialize(visited)


def _split_by_load(
    in_weights: DataFrame, edges: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Flag the highest-degree channels as ``busy``, up to the broadcast limit, and split the edges on that flag.

    Returns the flagged weights, the hot edges and the cold edges. The cold edges are partitioned by channel
    and persisted to avoid a shuffle in each iteration. The caller must unpersist them.
    """
    degrees = materialize(edges.groupBy("has").agg(F.count("*").alias("load")))
    # Safe to collect: the number of distinct degrees grows at most with the square root of the edge count.
    histogram = sorted(degrees.groupBy("load").count().collect(), reverse=True)
    cumulative_counts = zip(
        histogram, accumulate(channel_count for _, channel_count in histogram)
    )
    max_cold_degree = next(
        (
            row.load
            for row, total in cumulative_counts
            if total > MAX_BROADCAST_CHANNELS
        ),
        0,
    )
    hot_channels = broadcast(
        degrees.filter(col("load") > max_cold_degree).select(
            "has", lit(True).alias("busy")
        )
    )
    flagged = in_weights.join(
        hot_channels.withColumnRenamed("has", "wants"), "wants", "left"
    ).fillna(False, ["busy"])
    cold_edges = (
        edges.join(hot_channels, "has", "anti")
        .repartition("has")
        .sortWithinPartitions("has")
    )
    return *materialize_all(
        flagged, edges.join(hot_channels, "has", "semi")
    ), cold_edges.persist(StorageLevel.DISK_ONLY)


def _compute_transition_weights(market: Market, num_goods: int) -> DataFrame:
    """Return ``give_id, wants, share``: the fraction of a good's score passed to each good in a channel."""
    reach = market.accepted.groupBy("take_id").agg(F.count("*").alias("reach"))
    give_uses = market.gives.select("give_id", "give_uses")
    offer_groups = (
        market.offers.groupBy("give_id", "take_id").count().join(give_uses, "give_id")
    )
    weight = col("count") / col("give_uses") / coalesce("reach", lit(num_goods))
    return (
        join_summary(
            offer_groups,
            market.channels.of_takes.join(reach, "take_id"),
            ["take_id"],
            "left",
        )
        .groupBy("give_id", coalesce("wants", lit(_ALL_GOODS)).alias("wants"))
        .agg(F.sum(weight).alias("share"))
    )
