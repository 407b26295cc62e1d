"""Cluster near-duplicate documents into classes using ProbMinHash signatures, LSH banding and exact verification.

All near duplicates that share a bucket end up connected, without enumerating the bucket's pairs:

1. Texts with identical shingles are deduplicated into one node.
2. Every node in a bucket is compared with the bucket's first node. This resolves most buckets.
3. Where several classes remain, the similarity bound from ``_with_exclusive_weight_ratio`` prunes most nodes, such as
   the many documents that only share a passage. A very large bucket is also compared with its most central node.
4. Nodes still outside their bucket's largest class are compared with the rest of the bucket, block by block
   within tasks. Only this step can be superlinear: it costs the number of such nodes times the bucket size.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrays_zip,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    inline,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from swapmeet.llm.arrays import sizes_to_offsets, to_list_array
from swapmeet.llm.frames import derive_columns, temp_column_name
from swapmeet.llm.probminhash import (
    band_keys,
    probability_jaccard,
    shingle_bags,
    signatures,
    spanning_links,
)
from swapmeet.operators.graph.components import connected_components
from swapmeet.operators.joins import join_summary, never_broadcast, bloom_prefilter
from swapmeet.workspace import materialize, materialize_counted, materialize_measured

_ROUNDING = 1e-9


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate detection settings. The default bands miss 1 in 17,000 pairs with a similarity of exactly 0.8."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows_per_band: int = 6
    # Approximate number of shingles on each side of a block comparison. Bounds task memory.
    block_shingles: int = 500_000

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.rows_per_band) < 1
        ):
            raise ValueError(
                "the threshold must lie in (0, 1] and the sizes must be positive"
            )


def near_duplicate_classes(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id, class_id`` per id, where ``class_id`` is the smallest id in its near-duplicate component.

    Shingles are n-grams of lowercased words, weighted by the logarithm of their counts. A text shorter than n words
    is a single shingle, so all null and blank texts form one class. Rows with a null id are excluded. For duplicate
    ids, the text with the smallest hash is used. Other columns are ignored.
    """
    texts = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long").alias("node"), "text"
    )
    sketched = derive_columns(
        texts, partial(_sketch, similarity), "digest binary, buckets array<long>"
    )
    sketch = F.min(struct(xxhash64("text"), "digest", "buckets")).alias("sketch")
    sketches = materialize(
        sketched.groupBy("node")
        .agg(sketch)
        .select("node", "sketch.digest", "sketch.buckets")
    )
    distinct_sketches = materialize(
        sketches.groupBy("digest").agg(
            F.min("node").alias("node"), first("buckets").alias("buckets")
        )
    )
    doc_nodes = sketches.select(col("node").alias("doc_id"), "digest").join(
        distinct_sketches.drop("buckets"), "digest"
    )
    clustered = doc_nodes.join(
        _cluster_distinct_texts(distinct_sketches, texts, similarity), "node", "left"
    )
    return clustered.select("doc_id", coalesce("component", "node").alias("class_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row per class, the one with the smallest id, with all its columns. Rows with a null id are all kept."""
    canonical_ids = (
        near_duplicate_classes(docs, similarity)
        .filter(col("doc_id") == col("class_id"))
        .select("doc_id")
    )
    join_key = temp_column_name()
    row_num_col = temp_column_name()
    canonical_docs = docs.join(
        canonical_ids.toDF(join_key), col("doc_id") == col(join_key), "semi"
    )
    ranked = canonical_docs.withColumn(
        row_num_col,
        row_number().over(Window.partitionBy("doc_id").orderBy(xxhash64("text"))),
    )
    return (
        ranked.filter(col(row_num_col) == 1)
        .drop(row_num_col)
        .union(docs.filter(col("doc_id").isNull()))
    )


def _cluster_distinct_texts(
    distinct_sketches: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return ``node, component`` for every node except the smallest in each class."""
    members = never_broadcast(
        distinct_sketches.select("node", explode("buckets").alias("bucket"))
    )
    shared_buckets = (
        members.groupBy("bucket")
        .agg(F.min("node").alias("first"), count("*").alias("size"))
        .filter("size > 1")
    )
    candidates = join_summary(members, shared_buckets, ["bucket"]).filter(
        col("node") != col("first")
    )
    candidates = materialize(candidates.select("bucket", "node", "first"))
    pairs, n_pairs = materialize_counted(
        candidates.select("first", "node").toDF("a", "b").distinct()
    )

    texts = materialize(_lookup_pair_texts(pairs, n_pairs, texts))
    classes = connected_components(_verified(pairs, texts, similarity))
    members = _remap_classes(candidates.withColumn("class_id", col("node")), classes)
    mixed_buckets = (
        members.groupBy("bucket")
        .agg((F.min("class_id") < F.max("class_id")).alias("mixed"))
        .filter("mixed")
    )
    members, n_members = materialize_counted(
        join_summary(members, mixed_buckets.select("bucket"), ["bucket"], "semi")
    )
    return (
        _merge_bucket_classes(
            _with_exclusive_weight_ratio(members, texts, similarity),
            classes,
            texts,
            similarity,
        )
        if n_members
        else classes
    )


def _merge_bucket_classes(
    members: DataFrame, classes: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Merge classes that are linked by a near-duplicate pair within any bucket."""
    max_weight_expr = coalesce(F.max("outside_weight"), lit(0))
    members, max_outside_weight = materialize_measured(
        _filter_linkable_members(members, similarity), max_weight_expr
    )
    if max_outside_weight > similarity.block_shingles:
        large_bucket_members = members.filter(
            col("outside_weight") > similarity.block_shingles
        )
        pairs = large_bucket_members.filter(
            col("class_id") != col("centre.class_id")
        ).select("centre.node", "node")
        links = _verified(pairs.toDF("a", "b").distinct(), texts, similarity)
        classes = connected_components(links.union(classes))
        members, max_outside_weight = materialize_measured(
            _filter_linkable_members(_remap_classes(members, classes), similarity),
            max_weight_expr,
        )
    if not max_outside_weight:
        return classes
    components = connected_components(
        materialize(_links_of_outsiders(members, texts, similarity))
    )
    return components.union(
        _remap_classes(classes.toDF("node", "class_id"), components)
    )


def _filter_linkable_members(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Keep the bucket members that could still link to another class.

    Every such link involves an ``outsider``: a member that is not in the bucket's largest class.
    """
    members = members.drop("outsider", "outside_weight", "centre")
    class_stats = members.groupBy("bucket", "class_id").agg(
        F.sum("weight").alias("weight"),
        F.min(struct("strangeness", "node", "class_id")).alias("centre"),
    )
    bucket_stats = class_stats.groupBy("bucket").agg(
        (F.sum("weight") - F.max("weight")).alias("outside_weight"),
        F.max(struct("weight", "class_id")).class_id.alias("largest"),
        F.min("centre").alias("centre"),
    )
    upper_bound = 1 / (1 + col("strangeness") + col("centre.strangeness"))
    return (
        join_summary(members, bucket_stats.filter("outside_weight > 0"), ["bucket"])
        .filter(upper_bound >= similarity.threshold - _ROUNDING)
        .withColumn("outsider", col("class_id") != col("largest"))
        .drop("largest")
    )


def _links_of_outsiders(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Find links ``a, b`` between classes over a grid of ``outsider`` blocks (rows) by blocks of all nodes (columns).

    Buckets with the same first node overlap heavily, so they share a grid.
    """
    nodes = members.groupBy("first", "node", "class_id", "weight").agg(
        F.max("outsider").alias("outsider")
    )
    grid_sizes = nodes.groupBy("first").agg(
        ceil(
            F.sum(when(col("outsider"), col("weight"))) / similarity.block_shingles
        ).alias("rows"),
        ceil(F.sum("weight") / similarity.block_shingles).alias("columns"),
    )
    row, column = (
        pmod(xxhash64("node"), col(dimension)) for dimension in ("rows", "columns")
    )
    column_cells = transform(
        sequence(lit(0), col("rows") - 1), lambda i: array(i, column)
    )
    row_cells = transform(sequence(lit(0), col("columns") - 1), lambda j: array(row, j))
    cells = when(col("outsider"), array_union(column_cells, row_cells)).otherwise(
        column_cells
    )
    cell_members = (
        join_summary(nodes, grid_sizes.filter("rows > 0"), ["first"])
        .join(texts, "node")
        .withColumn("cell", explode(cells))
        .select(
            "first",
            "cell",
            "class_id",
            "text",
            (col("outsider") & (col("cell")[0] == row)).alias("seeks"),
        )
    )

    def find_cell_links(cell: pa.Table) -> pa.Table:
        bags = shingle_bags(cell["text"].combine_chunks(), similarity.shingle_words)
        probe_indices = np.flatnonzero(cell["seeks"].to_numpy())
        links = spanning_links(
            bags,
            cell["class_id"].to_numpy(),
            probe_indices,
            similarity.threshold - _ROUNDING,
        )
        return pa.table(
            list(np.array(list(links), np.int64).reshape(-1, 2).T), ["a", "b"]
        )

    return cell_members.groupBy("first", "cell").applyInArrow(
        find_cell_links, "a long, b long"
    )


def _with_exclusive_weight_ratio(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Add each node's ``weight`` and ``strangeness``, the ratio of its class-exclusive to its shared shingle weight.

    Nodes in different classes with ratios ``s`` and ``t`` have a similarity of at most ``1 / (1 + s + t)``.
    A node that shares no shingle with another class cannot link to one, so its rows are dropped.
    """
    nodes = texts.join(members.select("node", "class_id").distinct(), "node")
    bags = derive_columns(
        nodes,
        partial(_bag_columns, similarity),
        "shingles array<long>, weights array<int>, total long",
    )
    postings = never_broadcast(
        materialize(bags.drop("text")).select(
            "node",
            "class_id",
            "total",
            inline(arrays_zip("shingles", "weights")).alias("shingle", "weight"),
        )
    )
    shingle_flags = postings.groupBy("shingle").agg(
        (F.min("class_id") < F.max("class_id")).alias("shared")
    )
    shared_postings = join_summary(
        postings, shingle_flags.filter("shared").select("shingle"), ["shingle"], "semi"
    )
    exclusive_ratio = (F.max("total") / F.sum("weight") - 1).alias("strangeness")
    return members.join(
        shared_postings.groupBy("node").agg(
            exclusive_ratio, F.max("total").alias("weight")
        ),
        "node",
    )


def _lookup_pair_texts(pairs: DataFrame, n_pairs: int, texts: DataFrame) -> DataFrame:
    """Look up the text of each node in ``pairs`` without shuffling the rest of the corpus."""
    nodes = pairs.select(explode(array("a", "b")).alias("node"))
    matched_texts = bloom_prefilter(texts, nodes, ["node"], 2 * n_pairs).join(
        nodes.distinct(), "node", "semi"
    )
    return matched_texts.groupBy("node").agg(
        min_by("text", xxhash64("text")).alias("text")
    )


def _verified(pairs: DataFrame, texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the pairs ``a, b`` whose exact similarity meets the threshold.

    The result is materialized because merging the pairs in the same task would need a second Python worker.
    """
    with_texts = pairs.join(texts.toDF("a", "text_a"), "a").join(
        texts.toDF("b", "text_b"), "b"
    )
    scored = derive_columns(
        with_texts,
        partial(_compute_similarity, similarity),
        "similarity double",
        ["text_a", "text_b"],
    )
    return materialize(
        scored.filter(col("similarity") >= similarity.threshold - _ROUNDING).select(
            *pairs.columns
        )
    )


def _remap_classes(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each ``class_id`` with its component, if it has one."""
    joined = rows.join(components.toDF("class_id", "component"), "class_id", "left")
    return joined.withColumn("class_id", coalesce("component", "class_id")).select(
        *rows.columns
    )


def _sketch(similarity: Similarity, texts: pa.Array) -> dict:
    bags = shingle_bags(texts, similarity.shingle_words)
    keys = band_keys(
        signatures(bags, similarity.bands * similarity.rows_per_band), similarity.bands
    )
    return {
        "digest": [
            xxhash.xxh3_128_digest(bag.shingles.tobytes() + bag.weights.tobytes())
            for bag in bags
        ],
        "buckets": to_list_array(
            keys.ravel(), np.arange(len(bags) + 1) * similarity.bands
        ),
    }


def _bag_columns(similarity: Similarity, texts: pa.Array) -> dict:
    bags = shingle_bags(texts, similarity.shingle_words)
    offsets = sizes_to_offsets([len(bag.shingles) for bag in bags])
    return {
        "shingles": to_list_array(
            np.concatenate([bag.shingles for bag in bags]).view(np.int64), offsets
        ),
        "weights": to_list_array(
            np.concatenate([bag.weights for bag in bags]), offsets
        ),
        "total": [bag.weights.sum() for bag in bags],
    }


def _compute_similarity(
    similarity: Similarity, firsts: pa.Array, seconds: pa.Array
) -> dict:
    bags = (
        shingle_bags(texts, similarity.shingle_words) for texts in (firsts, seconds)
    )
    return {"similarity": list(map(probability_jaccard, *bags))}
