"""Find three-offer swap rings as cycles in the channel graph (see ``channels``).

An offer's route is a directed edge from a channel it has to a channel it wants. Offers form a ring
when their routes form a cycle, which may revisit a channel. Cycles are found among the distinct
routes first, and only then expanded into offers.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)

from swapmeet.operators.graph.disjoint import choose_disjoint
from swapmeet.operators.joins import never_broadcast, bloom_prefilter
from swapmeet.operators.ordered import first_rows, explode_sequence, with_row_number
from swapmeet.workspace import materialize, materialize_counted

_ROUTE_KEY = ["has", "wants"]
_CYCLE_NODES = ("x", "y", "z")
_CYCLE_EDGES = ("xy", "yz", "zx")
_MEMBER_ID_COLUMNS = ["a_doc_id", "b_doc_id", "c_doc_id"]
_MEMBER_FIELDS = ("doc_id", "user_id")
_ROTATIONS = ("abc", "bca", "cab")


def find_three_way_rings(routes: DataFrame) -> DataFrame:
    """Find rings of three users in which ``a`` takes from ``b``, ``b`` from ``c`` and ``c`` from ``a``.

    Each ring is returned once, rotated so that ``a`` has the smallest ``doc_id``.
    """
    return _expand_cycles_to_rings(*_find_cycles_and_routes(routes))


def find_disjoint_rings(routes: DataFrame) -> DataFrame:
    """Return the ``doc_id`` columns of a maximal set of offer-disjoint rings, without enumerating all rings.

    Each iteration allocates the available offers of each route to its cycles and selects among the resulting rings.
    A cycle has a ring if and only if it has one among three users per route, which gives the termination check.
    """
    cycles, available_offers = _find_cycles_and_routes(routes)
    selected_rings = []
    for turn in count():
        user_offer_counts = available_offers.groupBy(*_ROUTE_KEY, "user_id").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("offers")
        )
        top_users = materialize(
            first_rows(
                user_offer_counts,
                _ROUTE_KEY,
                [desc("offers"), asc("user_id")],
                3,
                "rank",
            )
        )
        sample_rings, sample_count = materialize_counted(
            _expand_cycles_to_rings(cycles, top_users, keep=_CYCLE_NODES)
        )
        if not sample_count:
            return reduce(
                DataFrame.union,
                [
                    rings.select(*_MEMBER_ID_COLUMNS)
                    for rings in [sample_rings, *selected_rings]
                ],
            )
        cycles = materialize(sample_rings.select(*_CYCLE_NODES).distinct())
        rings = (
            sample_rings.select(*_MEMBER_ID_COLUMNS)
            .union(_allocate_rings(cycles, available_offers, top_users, turn))
            .distinct()
        )
        # A pseudorandom priority keeps chains of conflicting rings short.
        selected_rings.append(
            choose_disjoint(
                rings.withColumn("lot", xxhash64(*_MEMBER_ID_COLUMNS)),
                _MEMBER_ID_COLUMNS,
                ["lot", *_MEMBER_ID_COLUMNS],
            )
        )
        assigned_ids = selected_rings[-1].select(
            explode(array(*_MEMBER_ID_COLUMNS)).alias("doc_id")
        )
        available_offers = materialize(
            available_offers.join(assigned_ids, "doc_id", "anti")
        )


def _allocate_rings(
    cycles: DataFrame, available_offers: DataFrame, top_users: DataFrame, turn: int
) -> DataFrame:
    """Build candidate rings by zipping the offers on each cycle's routes, up to that cycle's share of them.

    Offers are in pseudorandom order, seeded by the iteration number ``turn``. A user who owns most of a route's
    offers would invalidate most candidates, so some allocations exclude that user from two of the three positions.
    """
    top_user_per_route = top_users.filter("rank = 1").select(
        *_ROUTE_KEY, col("user_id").alias("leader")
    )
    flagged_offers = available_offers.join(top_user_per_route, _ROUTE_KEY).withColumn(
        "leads", col("user_id") == col("leader")
    )
    order = [*map(asc, [*_ROUTE_KEY, "leads"]), xxhash64("doc_id", lit(turn))]
    numbered_offers = materialize(with_row_number(flagged_offers, order, "place"))

    offer_count = F.count("*")
    other_offer_count = count_if(~col("leads"))
    route_stats = numbered_offers.groupBy(*_ROUTE_KEY).agg(
        F.min("place").alias("top"),
        offer_count.alias("all"),
        when(2 * other_offer_count < offer_count, other_offer_count)
        .otherwise(offer_count)
        .alias("minor"),
    )
    route_stats = materialize(
        route_stats.join(
            _explode_cycle_routes(cycles)
            .groupBy(*_ROUTE_KEY)
            .agg(F.count("*").alias("uses")),
            _ROUTE_KEY,
        )
    )
    allocations = cycles.withColumn("whole", explode(lit(["abc", "a", "b", "c"])))
    pool_sizes = {}
    for member, route in zip("abc", _CYCLE_EDGES):
        stats_struct = struct("top", "all", "minor", "uses")
        allocations = allocations.join(
            route_stats.select(*_ROUTE_KEY, stats_struct).toDF(*route, member),
            list(route),
        )
        pool_sizes[member] = when(
            col("whole").contains(member), col(f"{member}.all")
        ).otherwise(col(f"{member}.minor"))

    ring_quota = ceil(
        least(
            *[
                pool_size / col(f"{member}.uses")
                for member, pool_size in pool_sizes.items()
            ]
        )
    )
    candidates = explode_sequence(allocations, ring_quota, "card")
    for member, pool_size in pool_sizes.items():
        offset = shiftrightunsigned(xxhash64(*_CYCLE_NODES, lit(member), lit(turn)), 2)
        offers = numbered_offers.select("place", *_MEMBER_FIELDS).toDF(
            "place", f"{member}_doc_id", f"{member}_user_id"
        )
        keyed_candidates = candidates.withColumn(
            "place",
            col(f"{member}.top") + (offset + col("card")) % greatest(pool_size, lit(1)),
        )
        candidates = never_broadcast(keyed_candidates).join(offers, "place")
    user_ids = array(*[f"{member}_user_id" for member in pool_sizes])
    return candidates.filter(size(array_distinct(user_ids)) == len(pool_sizes)).select(
        *_MEMBER_ID_COLUMNS
    )


def _find_cycles_and_routes(routes: DataFrame) -> tuple[DataFrame, DataFrame]:
    routes = materialize(routes)
    cycles, cycle_count = materialize_counted(
        _find_triangles(materialize(routes.select(*_ROUTE_KEY).distinct()))
    )
    return cycles, materialize(
        bloom_prefilter(
            routes,
            _explode_cycle_routes(cycles),
            _ROUTE_KEY,
            len(_CYCLE_EDGES) * cycle_count,
        )
    )


def _explode_cycle_routes(cycles: DataFrame) -> DataFrame:
    edges = [
        struct(col(src).alias("has"), col(dst).alias("wants"))
        for src, dst in _CYCLE_EDGES
    ]
    return cycles.select(inline(array(*edges)))


def _expand_cycles_to_rings(
    cycles: DataFrame, routes: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Expand the cycles into all rings of three distinct users, retaining the cycle columns listed in ``keep``."""
    min_doc_id = least("a_doc_id", "b_doc_id", "c_doc_id")
    # A cycle within a single channel is unchanged by rotation, so it yields each ring three times. Keep only one.
    is_canonical = (col("x") != col("z")) | (col("a_doc_id") == min_doc_id)
    rings = (
        cycles.join(_alias_member_columns(routes, "a", "x", "y"), ["x", "y"])
        .join(_alias_member_columns(routes, "b", "y", "z"), ["y", "z"])
        .filter(col("a_user_id") != col("b_user_id"))
        .join(_alias_member_columns(routes, "c", "z", "x"), ["z", "x"])
        .filter(
            (col("c_user_id") != col("a_user_id"))
            & (col("c_user_id") != col("b_user_id"))
            & is_canonical
        )
    )

    def build_rotated_column(position: int, field: str) -> Column:
        cases = [
            when(
                col(f"{rotation[0]}_doc_id") == min_doc_id,
                col(f"{rotation[position]}_{field}"),
            )
            for rotation in _ROTATIONS
        ]
        return coalesce(*cases).alias(f"{'abc'[position]}_{field}")

    return rings.select(
        *keep,
        *[
            build_rotated_column(position, field)
            for field in _MEMBER_FIELDS
            for position in range(3)
        ],
    )


def _alias_member_columns(
    routes: DataFrame, member: str, has_alias: str, wants_alias: str
) -> DataFrame:
    return routes.select("has", "wants", "doc_id", "user_id").toDF(
        has_alias, wants_alias, f"{member}_doc_id", f"{member}_user_id"
    )


def _find_triangles(edges: DataFrame) -> DataFrame:
    """Return each cycle ``x -> y -> z -> x`` once, starting from its lowest-degree channel.

    Two edges are joined only at the lowest-degree of their three channels, which avoids
    pairing up the many edges of a high-degree channel.
    """
    degrees = materialize(
        edges.select(explode(array("has", "wants")).alias("channel"))
        .groupBy("channel")
        .count()
    )
    edges_with_degrees = edges.join(degrees.toDF("has", "has_degree"), "has").join(
        degrees.toDF("wants", "wants_degree"), "wants"
    )
    is_ascending = array("has_degree", "has") <= array("wants_degree", "wants")
    edges = materialize(
        edges_with_degrees.select("has", "wants", is_ascending.alias("climbs"))
    )

    out_edges = edges.filter("climbs").select(
        col("has").alias("x"), col("wants").alias("y")
    )
    in_edges = edges.filter(~col("climbs")).select(
        col("has").alias("z"), col("wants").alias("x")
    )
    closing_edges = edges.select(col("has").alias("y"), col("wants").alias("z"))
    cycles = bloom_prefilter(
        out_edges.join(in_edges, "x"), closing_edges, ["y", "z"]
    ).join(closing_edges, ["y", "z"])
    return cycles.unionByName(
        out_edges.filter(col("x") == col("y")).withColumn("z", col("x"))
    )
