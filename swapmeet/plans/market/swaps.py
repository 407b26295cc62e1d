"""Swaps among two, three or any number of users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    least,
    lit,
    struct,
)

from swapmeet.operators.allocation import allocate_partners
from swapmeet.operators.graph.strong_components import strongly_connected_components
from swapmeet.operators.joins import join_summary
from swapmeet.operators.market import Market
from swapmeet.operators.rings import find_disjoint_rings, find_three_way_rings
from swapmeet.sources.dataset import Dataset, Inputs
from swapmeet.workspace import materialize

_PAIR_ID_COLUMNS = ["a_doc_id", "b_doc_id"]
_TRIPLE_ID_COLUMNS = ["a_doc_id", "b_doc_id", "c_doc_id"]


def three_way_swaps(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find swap rings (directed cycles) of three users, each of whom accepts the next user's good.

    Returns each ring's offers and users, where ``a`` takes from ``b``, ``b`` from ``c`` and ``c`` from
    ``a``, and ``a`` has the smallest ``doc_id``. A ring that is valid in both directions is listed twice.
    """
    return find_three_way_rings(_load_market(spark, inputs).routes())


def swap_ring_groups(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Group offers that belong to a swap ring of any length into markets that can be cleared independently.

    Groups are the strongly connected components of the graph that links each offer to those it accepts.
    Returns the offers in groups of two or more, with the group's smallest ``doc_id`` and its size.
    """
    market = _load_market(spark, inputs)
    components = strongly_connected_components(
        market.routes().select(col("has").alias("source"), col("wants").alias("target"))
    )

    def map_to_components(channels: DataFrame, channel_col: str) -> DataFrame:
        labeled = channels.join(
            components.withColumnRenamed("node", channel_col), channel_col, "left"
        )
        return (
            labeled.withColumn("component", coalesce("component", channel_col))
            .drop(channel_col)
            .distinct()
        )

    # An offer is in a ring when one of its routes has both endpoints in the same component of the channel graph.
    take_side = join_summary(
        market.offers, map_to_components(market.channels.of_takes, "wants"), ["take_id"]
    )
    ring_offers = join_summary(
        take_side,
        map_to_components(market.channels.of_gives, "has"),
        ["give_id", "component"],
    )
    members = materialize(ring_offers.select("doc_id", "component").distinct())

    groups = members.groupBy("component").agg(
        F.min("doc_id").alias("group_id"), count("*").alias("group_size")
    )
    return join_summary(
        members, groups.filter(col("group_size") > 1), ["component"]
    ).drop("component")


def allocate_single_partner(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Greedily assign each offer at most one partner, since a good can be swapped only once.

    Matching pairs of different users' offers are considered in ``doc_id`` order, and a pair is
    selected if both offers are still unassigned. Returns the selected pairs.
    """
    return allocate_partners(Dataset(spark, inputs).offers.scan(spark))


def clear_swap_rings(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Clear the market by allocating two-way swaps, then three-way swaps, until none remain.

    Returns every offer with its user and, if it is in a swap, the offer that it ``receives_from``,
    the ring's smallest ``doc_id`` and its size. Each offer is in at most one swap.
    """
    offers = (
        Dataset(spark, inputs)
        .offers.scan(spark)
        .select("doc_id", "user_id", "give", "take")
    )
    pair_members = _explode_ring_members(allocate_partners(offers), _PAIR_ID_COLUMNS)
    unpaired = materialize(offers.join(pair_members, "doc_id", "anti"))
    triple_members = _explode_ring_members(
        find_disjoint_rings(Market(unpaired).routes()), _TRIPLE_ID_COLUMNS
    )
    return offers.select("doc_id", "user_id").join(
        pair_members.union(triple_members), "doc_id", "left"
    )


def _load_market(spark: SparkSession, inputs: Inputs) -> Market:
    return Market(Dataset(spark, inputs).offers.scan(spark))


def _explode_ring_members(rings: DataFrame, id_columns: list[str]) -> DataFrame:
    """Explode each ring into one row per offer, where each member receives from the next."""
    member_structs = [
        struct(col(taker).alias("doc_id"), col(giver).alias("receives_from"))
        for taker, giver in zip(id_columns, id_columns[1:] + id_columns[:1])
    ]
    ring_id = least(*id_columns).alias("ring_id")
    ring_size = lit(len(id_columns)).alias("ring_size")
    return rings.select(inline(array(*member_structs)), ring_id, ring_size)
