"""Strongly connected components of a directed graph.

Each node gets a pseudo-random rank and is labelled with the minimum rank among its descendants and
among its ancestors. If both labels refer to the same node, it belongs to that node's component. A
component cannot span different label pairs, so the remaining nodes are partitioned into subgraphs.
Subgraphs within the size limit are solved locally in a task; larger ones are labelled again.

The global minimum rank is propagated first, so most nodes of a giant component never propagate any other.
A node that has propagated it has converged, and each iteration shuffles only the edges of changed nodes.
"""

from collections import defaultdict
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from swapmeet.operators.graph.parts import MAX_PART_ROWS, split_parts
from swapmeet.operators.joins import bloom_prefilter
from swapmeet.workspace import materialize, materialize_measured

_MIN_RANK = -(1 << 63)
# Every edge is tested against the Bloom filter in every iteration, so oversize it to reduce false positives.
_ROOM_PER_NODE = 2


def strongly_connected_components(
    edges: DataFrame, max_part_rows: int = MAX_PART_ROWS
) -> DataFrame:
    """Return ``node, component`` for the edges ``source, target``, using a member node as the component id.

    A node missing from the result is a singleton component.
    """
    remaining = materialize(edges.where(col("source") != col("target")).distinct())
    component_dfs = []
    while remaining is not None:
        labels = _propagate_min_ranks(remaining)
        is_resolved = col("ancestor") == col("descendant")
        roots = labels.where(is_resolved & (col("rank") == col("ancestor")))
        component_ids = roots.select("ancestor", col("node").alias("component"))
        component_dfs.append(
            labels.where(is_resolved)
            .join(component_ids, "ancestor")
            .select("node", "component")
        )

        unresolved = labels.where(~is_resolved).select(
            "node", xxhash64("ancestor", "descendant")
        )
        sources = unresolved.toDF("source", "part")
        internal_edges = bloom_prefilter(remaining, sources, ["source"]).join(
            sources, "source"
        )
        internal_edges = internal_edges.join(
            unresolved.toDF("target", "part"), ["target", "part"]
        )
        small_parts, large_parts = split_parts(internal_edges, max_part_rows)
        remaining = None if large_parts is None else large_parts.drop("part")
        component_dfs.append(_run_kosaraju(small_parts))
    return materialize(reduce(DataFrame.unionByName, component_dfs))


def _propagate_min_ranks(edges: DataFrame) -> DataFrame:
    """Return ``node, rank, ancestor, descendant`` with each node's minimum ancestor and descendant ranks."""
    bidirectional = edges.select(
        lit(True).alias("forward"), col("source").alias("node"), "target"
    ).union(edges.select(lit(False), "target", "source"))
    # Hashing permutes the 64-bit ids. A high-degree node gets the minimum rank so that it propagates quickly.
    degrees = materialize(
        bidirectional.groupBy("node").agg(
            count_if("forward").alias("out"), count("*").alias("all")
        )
    )
    hub = degrees.agg(max_by("node", least("out", col("all") - col("out")))).first()[0]
    rank = (
        xxhash64("node")
        .bitwiseXOR(xxhash64(lit(hub).cast("long")))
        .bitwiseXOR(_MIN_RANK)
    )

    directions = explode(lit([True, False])).alias("forward")
    is_hub = rank == _MIN_RANK
    state = degrees.select(
        directions, "node", rank.alias("label"), is_hub.alias("changed")
    )
    keys = ["forward", "node"]
    hub_phase = True
    changed_count = 2
    converged_count = 0
    while changed_count:
        frontier = state.where("changed")
        active = state.where(col("label") != _MIN_RANK)
        frontier_edges = frontier.join(
            bloom_prefilter(
                bidirectional, frontier, keys, _ROOM_PER_NODE * changed_count
            ),
            keys,
        )
        messages = frontier_edges.select(
            "forward", col("target").alias("node"), "label"
        )
        if hub_phase:
            converged_count += changed_count
        else:
            # Pointer jumping: reachability is transitive, so a label's own label crosses long chains in few iterations.
            shortcuts = active.select(*keys, col("label").alias("rank")).join(
                frontier.select("forward", rank.alias("rank"), "label"),
                ["forward", "rank"],
            )
            messages = messages.unionByName(shortcuts.drop("rank"))
        current_labels = active.select(*keys, "label", col("label").alias("held"))
        updated = (
            current_labels.unionByName(messages, allowMissingColumns=True)
            .groupBy(*keys)
            .agg(
                F.min("label").alias("label"),
                (F.min("label") < F.min("held")).alias("changed"),
            )
            .dropna(subset="changed")
        )
        state, (changed_count, row_count) = materialize_measured(
            updated, struct(count_if("changed"), count("*"))
        )
        # The hub phase lasts only while its reach grows by over 50% per iteration, so it is short on any graph.
        if hub_phase and 2 * changed_count <= converged_count:
            state = state.withColumn("changed", lit(True))
            hub_phase = False
            changed_count = row_count

    ancestor, descendant = (
        F.min(when(col("forward") == forward, col("label")))
        for forward in (True, False)
    )
    per_node = state.unionByName(
        degrees.select("node"), allowMissingColumns=True
    ).groupBy("node")
    labels = per_node.agg(
        *[coalesce(label, lit(_MIN_RANK)) for label in (ancestor, descendant)]
    )
    return materialize(
        labels.toDF("node", "ancestor", "descendant").withColumn("rank", rank)
    )


def _run_kosaraju(parts: GroupedData) -> DataFrame:
    """Run Kosaraju's algorithm on each group of small subgraphs."""

    def dfs_postorder(
        start: int, neighbours: dict[int, list[int]], seen: set[int]
    ) -> list[int]:
        postorder = []
        stack = [] if start in seen else [start]
        seen.add(start)
        while stack:
            if not neighbours[stack[-1]]:
                postorder.append(stack.pop())
            elif (node := neighbours[stack[-1]].pop()) not in seen:
                seen.add(node)
                stack.append(node)
        return postorder

    def find_components(edges: pd.DataFrame) -> pd.DataFrame:
        forward = defaultdict(list)
        backward = defaultdict(list)
        for source, target in zip(edges["source"].tolist(), edges["target"].tolist()):
            forward[source].append(target)
            backward[target].append(source)
        visited, assigned = set(), set()
        order = [
            node
            for start in list(forward)
            for node in dfs_postorder(start, forward, visited)
        ]
        members = [
            (node, start)
            for start in reversed(order)
            for node in dfs_postorder(start, backward, assigned)
        ]
        return pd.DataFrame(members, columns=["node", "component"])

    return parts.applyInPandas(find_components, "node long, component long")
