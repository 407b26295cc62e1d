"""A compact representation of the relation "this offer's take accepts that offer's give".

As explicit pairs, the relation is quadratic in the number of offers, because a fixed fraction of them
give or want the most common goods. Instead, every accepted take-give pair is assigned to one channel,
a join key owned by either the take or the give side. An offer's ``wants`` are the channels of its take,
and its ``has`` are the channels of its give. One offer accepts another if and only if the first's
``wants`` and the second's ``has`` share a channel, in which case they share exactly one.

A pair uses its give's channel only if that give is frequent, and more frequent than the take. As a result,
neither a popular pattern nor a popular good is ever expanded once per offer.

The larger a store, the more *broad* takes, such as ``saw|axe`` or ``.*``, accept each of its gives. For these takes,
gives accepted by exactly the same broad takes form one equivalence class (``shelf``) with its own channel.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    col,
    desc,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
)

from swapmeet.operators.joins import bloom_prefilter
from swapmeet.workspace import materialize, materialize_all, materialize_counted

COMMON_GIVE_USES = 64
# A take is broad if it accepts more gives than this.
_MAX_NARROW_FANOUT = 64
# Caps the broadcast size. Takes beyond the limit are matched to individual gives, like narrow takes.
_MAX_BROAD_TAKES = 100_000


class Channels(NamedTuple):
    """Materialized channel mappings: ``take_id, wants`` for takes and ``give_id, has`` for gives."""

    of_takes: DataFrame
    of_gives: DataFrame


def assign_channels(accepted: DataFrame) -> Channels:
    """Assign channels to a materialized table of accepted pairs with ``take_id, give_id, take_uses, give_uses``."""
    fanout = (
        accepted.groupBy("take_id").count().filter(col("count") > _MAX_NARROW_FANOUT)
    )
    broad_takes = materialize(
        fanout.orderBy(desc("count"), "take_id")
        .limit(_MAX_BROAD_TAKES)
        .select("take_id")
    )
    give_groups, group_pairs = _group_equivalent_gives(
        accepted.join(broadcast(broad_takes), "take_id", "semi")
    )
    by_group = materialize(
        group_pairs.select("take_id", "shelf", _channel("shelf", "shelf_uses"))
    )
    narrow_pairs = accepted.join(broadcast(broad_takes), "take_id", "anti")
    by_give = narrow_pairs.select(
        "take_id", "give_id", _channel("give_id", "give_uses")
    )

    direct = by_give.drop("take_id")
    is_own_channel = col("channel") == col("give_id")
    via_groups = give_groups.join(by_group.drop("take_id").distinct(), "shelf").select(
        "give_id", "channel"
    )
    give_channels = (
        direct.filter(~is_own_channel)
        .union(direct.filter(is_own_channel).distinct())
        .union(via_groups)
    )
    take_channels = by_give.union(by_group).select("take_id", "channel").distinct()
    return Channels(
        *materialize_all(
            take_channels.toDF("take_id", "wants"), give_channels.toDF("give_id", "has")
        )
    )


def routes(offers: DataFrame, channels: Channels) -> DataFrame:
    """Replace each offer's ``take_id`` and ``give_id`` with every combination of ``wants`` and ``has``."""
    return (
        offers.join(channels.of_takes, "take_id")
        .join(channels.of_gives, "give_id")
        .drop("take_id", "give_id")
    )


def _group_equivalent_gives(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Group the gives that are accepted by the same set of takes.

    Returns the ``give_id, shelf`` mapping, and the pairs of each group's smallest give id with ``shelf, shelf_uses``.
    """
    takes_hash = struct(
        *[bit_xor(xxhash64(lit(seed), "take_id")) for seed in range(2)]
    ).alias("takes")
    signatures = materialize(pairs.groupBy("give_id", "give_uses").agg(takes_hash))
    groups, group_count = materialize_counted(
        signatures.groupBy("takes").agg(
            F.min("give_id").alias("give_id"), F.sum("give_uses").alias("shelf_uses")
        )
    )
    # Give ids are positive, so group ids are below -1.
    groups = groups.withColumn("shelf", -1 - col("give_id"))
    give_groups = signatures.join(groups.select("takes", "shelf"), "takes").select(
        "give_id", "shelf"
    )
    return give_groups, bloom_prefilter(pairs, groups, ["give_id"], group_count).join(
        groups.drop("takes"), "give_id"
    )


def _channel(id_column: str, uses_column: str) -> Column:
    is_frequent_give = col(uses_column) > greatest("take_uses", lit(COMMON_GIVE_USES))
    return (
        when(is_frequent_give, col(id_column))
        .otherwise(col("take_id"))
        .alias("channel")
    )
