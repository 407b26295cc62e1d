"""Compute connected components in a number of iterations logarithmic in the graph's size.

Each iteration runs the small-star and large-star steps of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014). Small-star merges the links within each partition, before and after a shuffle by node,
so a high-degree node shuffles only a few links. Large-star is a join whose skewed partitions can be split.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit

from swapmeet.operators.joins import join_summary
from swapmeet.workspace import materialize

LINKS_PER_MERGE = 500_000


def connected_components(
    links: DataFrame, links_per_merge: int = LINKS_PER_MERGE
) -> DataFrame:
    """Return ``node, component`` for the undirected links ``a, b``; a component's id is its smallest node id.

    That root node is omitted from the output: a node without a row is its own component id.
    ``links_per_merge`` bounds the memory of a task and does not affect the result.
    """
    forest = links.where(col("a") != col("b")).select(
        greatest("a", "b").cast("long").alias("node"),
        least("a", "b").cast("long").alias("parent"),
    )
    while True:
        forest = materialize(_small_star(forest, links_per_merge))
        if _is_flat(forest):
            return forest.withColumnRenamed("parent", "component")
        forest = _large_star(forest)


def _large_star(forest: DataFrame) -> DataFrame:
    """Link every node to its parent's smallest parent."""
    minima = (
        forest.groupBy("node")
        .agg(F.min("parent").alias("least"))
        .withColumnRenamed("node", "parent")
    )
    return join_summary(forest, minima, ["parent"], "left").select(
        "node", coalesce("least", "parent").alias("parent")
    )


def _small_star(forest: DataFrame, links_per_merge: int) -> DataFrame:
    """Link every node and all of its parents to the smallest node reachable through their task's local links."""

    def link_to_roots(links: pd.DataFrame) -> pd.DataFrame:
        nodes, node_indices = np.unique(
            np.concatenate([links["node"], links["parent"]]), return_inverse=True
        )
        endpoints = node_indices.reshape(2, -1)
        root = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(root[root], root):
                root = root[root]
            endpoints = root[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        return pd.DataFrame({"node": nodes, "parent": nodes[root]})[
            nodes != nodes[root]
        ]

    def merge_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if len(batch) and sum(map(len, buffer)) >= links_per_merge:
                merged = link_to_roots(pd.concat(buffer))
                carry_over = merged["node"] == batch["node"].iloc[-1]
                yield merged[~carry_over]
                buffer = [merged[carry_over]]
        if buffer:
            yield link_to_roots(pd.concat(buffer))

    combined = forest.mapInPandas(merge_batches, "node long, parent long")
    return (
        combined.repartition("node")
        .sortWithinPartitions("node")
        .mapInPandas(merge_batches, combined.schema)
    )


def _is_flat(forest: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    endpoints = forest.select("node", lit(1).alias("parents")).union(
        forest.select("parent", lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("parents").alias("parents"), count("*").alias("links")
    )
    return degrees.where((col("parents") > 0) & (col("links") > 1)).isEmpty()
