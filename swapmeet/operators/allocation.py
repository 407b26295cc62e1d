"""Greedy one-to-one matching of offers in arrival order, without enumerating the pairs between duplicates.

Offers with identical texts form one *kind* and share a FIFO queue. Compatible kinds are linked, and
offers can only affect each other within a connected component (a *part*) of that graph. Components within
the size limit are allocated inside tasks. In larger ones, kinds with identical neighbours share a queue.
Queues that match only each other are paired by rank in Spark, up to the first same-user pair.
For the rest, each iteration allocates a prefix of each queue, until a choice depends on an offer beyond it.
If the links alone are too many for a task, all pairs of offers that are each other's first choice
are selected at once, which drains queues and splits the component.
"""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
    xxhash64,
)

from swapmeet.operators.graph.components import connected_components
from swapmeet.operators.graph.disjoint import select_top_ranked
from swapmeet.operators.graph.parts import PASSES_BETWEEN_SPLITS, split_parts
from swapmeet.operators.joins import join_summary, never_broadcast
from swapmeet.operators.matching import OfferIndex, match_offer_groups_within
from swapmeet.operators.ordered import first_rows, with_preceding_aggregates
from swapmeet.workspace import materialize, materialize_all, materialize_counted

# Maximum offer and link rows, of four numbers each, that one component may load into a task.
MAX_QUEUED_ROWS = 500_000

_PAIR = ["a_doc_id", "b_doc_id"]
_CHOSEN = [*_PAIR, "a_user_id", "b_user_id"]
# Sentinel user id for a row that represents the offers of multiple users.
_ANY_USER = -(2**63)


def allocate_partners(
    offers: DataFrame, max_part_rows: int = MAX_QUEUED_ROWS
) -> DataFrame:
    """Pair stored offers and return ``a_doc_id, b_doc_id, a_user_id, b_user_id``, where ``a`` is the earlier offer.

    In ``doc_id`` order, each unmatched offer is paired with the earliest compatible unmatched offer of another user.
    """
    unmatched, links = _build_queues_and_links(offers)
    results = []
    while True:
        small, large = split_parts(
            _union_offers_and_links(unmatched, links), max_part_rows
        )
        results.append(_allocate_in_tasks(small))
        if large is None:
            all_pairs = reduce(DataFrame.unionByName, results)
            return materialize(all_pairs.where(col("a_doc_id") != col("b_doc_id")))

        large = materialize(_merge_equivalent_kinds(large))
        if (rank_pairs := _pair_single_link_parts(large)) is not None:
            results.append(rank_pairs)
            allocated = rank_pairs.select(
                explode(array(*_PAIR)).alias("item"), lit(False).alias("is_link")
            )
            large = materialize(
                large.join(never_broadcast(allocated), ["item", "is_link"], "anti")
            )
        link_counts = large.groupBy("part").agg(count_if("is_link").alias("links"))
        dense_parts, dense_count = materialize_counted(
            link_counts.where(col("links") > max_part_rows)
        )
        queue_prefixes = _fronts(
            materialize(large.join(dense_parts, "part", "anti")), max_part_rows
        )
        results.append(materialize(_allocate_in_tasks(queue_prefixes.groupBy("part"))))

        unmatched = large.where(~col("is_link")).select(
            "kind", col("item").alias("doc_id"), "user_id"
        )
        unmatched = _drop_served_offers(unmatched, results[-1])
        links = large.where("is_link").select("kind", col("item").alias("other_kind"))
        for _ in range(PASSES_BETWEEN_SPLITS if dense_count else 0):
            candidates = materialize(_pair_queue_heads(unmatched, links))
            results.append(
                materialize(
                    select_top_ranked(
                        candidates.select(*_CHOSEN), members=_PAIR, order=_PAIR
                    )
                )
            )
            unmatched = _drop_served_offers(unmatched, results[-1])
            links = candidates.select("kind", "other_kind").distinct()


def _drop_served_offers(unmatched: DataFrame, pairs: DataFrame) -> DataFrame:
    return materialize(
        unmatched.join(
            pairs.select(explode(array(*_PAIR)).alias("doc_id")), "doc_id", "anti"
        )
    )


def _merge_equivalent_kinds(rows: DataFrame) -> DataFrame:
    """Map each kind to the smallest kind id with exactly the same neighbours."""
    links = rows.where("is_link")
    directed_links = (
        links.select("kind", "item").union(links.select("item", "kind")).distinct()
    )
    neighbour_hash = struct(
        *[bit_xor(xxhash64(lit(seed), "item")) for seed in range(2)]
    ).alias("suited")
    signatures = materialize(directed_links.groupBy("kind").agg(neighbour_hash))
    queues = join_summary(
        signatures,
        signatures.groupBy("suited").agg(F.min("kind").alias("queue")),
        ["suited"],
    )
    queues = materialize(queues.select("kind", "queue"))

    def map_to_queue(df: DataFrame, column: str) -> DataFrame:
        return (
            df.join(queues.toDF(column, "queue"), column)
            .withColumn(column, col("queue"))
            .drop("queue")
        )

    queue_links = map_to_queue(map_to_queue(links, "kind"), "item").distinct()
    return map_to_queue(rows.where(~col("is_link")), "kind").unionByName(queue_links)


def _pair_single_link_parts(rows: DataFrame) -> DataFrame | None:
    """Pair offers by rank in each single-link component, or return ``None`` if there is no such component.

    Pairs the n-th offers of two queues, or consecutive offers of a self-linked queue, stopping at the first
    same-user pair. If there is no such conflict, leftover offers are paired with themselves.
    """
    link = struct(
        least("kind", "item").alias("one"), greatest("kind", "item").alias("other")
    )
    bounds = (
        rows.where("is_link")
        .groupBy("part")
        .agg(F.min(link).alias("link"), F.max(link).alias("last"))
    )
    stride = when(col("link.one") == col("link.other"), 2).otherwise(1).alias("stride")
    parts, part_count = materialize_counted(
        bounds.where(col("link") == col("last")).select("part", stride)
    )
    if not part_count:
        return None

    offers = materialize(rows.where(~col("is_link")).join(parts, "part"))
    ranked = with_preceding_aggregates(
        offers, ["kind"], shiftright("item", 16), ["item"], place=(F.sum, lit(1))
    )
    offer = struct("item", "user_id")
    a = col("a")
    b = col("b")
    per_rank = ranked.groupBy("part", expr("place div stride").alias("rank"))
    pairs = materialize(per_rank.agg(F.min(offer).alias("a"), F.max(offer).alias("b")))
    conflicts = pairs.where((a["item"] != b["item"]) & (a["user_id"] == b["user_id"]))
    with_cutoff = join_summary(
        pairs,
        conflicts.groupBy("part").agg(F.min("rank").alias("end")),
        ["part"],
        "left",
    )
    valid_pairs = with_cutoff.where(isnull("end") | (col("rank") < col("end")))
    return materialize(
        valid_pairs.select(a["item"], b["item"], a["user_id"], b["user_id"]).toDF(
            *_CHOSEN
        )
    )


def _fronts(rows: DataFrame, max_part_rows: int) -> DataFrame:
    """Return all links and a prefix of each queue, totalling about ``max_part_rows`` offers per component.

    The offers of a queue's first user are ranked separately, so one high-volume user cannot fill the prefix.
    The first offer past the limit in each ranking is kept as a sentinel for the rest, flagged ``behind``.
    """
    offers = rows.where(~col("is_link"))
    queues = offers.groupBy("part", "kind").agg(
        min_by("user_id", "item").alias("leader"), count("*").alias("size")
    )
    part_window = Window.partitionBy("part")
    share = (
        col("size") / F.sum("size").over(part_window) + 1 / count("*").over(part_window)
    ) / 2
    limits = materialize(
        queues.select("kind", "leader", ceil(share * max_part_rows / 2).alias("depth"))
    )
    flagged = materialize(
        offers.join(limits, "kind").withColumn("leads", col("user_id") == col("leader"))
    )
    ranked = with_preceding_aggregates(
        flagged,
        ["kind", "leads"],
        shiftright("item", 16),
        ["item"],
        place=(F.sum, lit(1)),
    )

    at_limit = col("place") == col("depth")
    updates = {
        "behind": at_limit,
        "user_id": when(at_limit & ~col("leads"), _ANY_USER).otherwise(col("user_id")),
    }
    queue_prefixes = ranked.where(col("place") <= col("depth")).withColumns(updates)
    return queue_prefixes.select(*rows.columns).union(rows.where("is_link"))


def _build_queues_and_links(offers: DataFrame) -> list[DataFrame]:
    """Return ``kind, doc_id, user_id`` for offers with any match, and ``kind, other_kind`` for compatible kinds."""
    texts = struct("give", "take").alias("texts")
    compatible_pairs = match_offer_groups_within(OfferIndex.of(offers)).select(
        struct("a.give", "a.take").alias("texts"),
        struct("b.give", "b.take").alias("other_texts"),
    )
    matched_texts = compatible_pairs.select(
        explode(array("texts", "other_texts")).alias("texts")
    ).distinct()
    kinds = materialize(matched_texts.withColumn("kind", monotonically_increasing_id()))
    other_kinds = kinds.toDF("other_texts", "other_kind")
    return materialize_all(
        offers.select(texts, "doc_id", "user_id")
        .join(kinds, "texts")
        .select("kind", "doc_id", "user_id"),
        compatible_pairs.join(kinds, "texts")
        .join(other_kinds, "other_texts")
        .select("kind", "other_kind"),
    )


def _union_offers_and_links(unmatched: DataFrame, links: DataFrame) -> DataFrame:
    """Union offers and links, adding the component id as ``part``. ``item`` holds a ``doc_id`` or the other kind."""
    offer_rows = unmatched.select(
        "kind", col("doc_id").alias("item"), "user_id", lit(False).alias("is_link")
    )
    rows = offer_rows.union(links.select("kind", "other_kind", lit(0), lit(True)))
    rows = rows.withColumn("behind", lit(False))
    components = connected_components(links.toDF("a", "b")).withColumnRenamed(
        "node", "kind"
    )
    return rows.join(components, "kind", "left").select(
        *rows.columns, coalesce("component", "kind").alias("part")
    )


def _pair_queue_heads(unmatched: DataFrame, links: DataFrame) -> DataFrame:
    """Build candidate pairs from the heads of linked queues.

    Two offers per queue suffice: a first choice is either the earliest offer or the earliest of a second user.
    """
    first_per_user = unmatched.groupBy("kind", "user_id").agg(
        F.min("doc_id").alias("doc_id")
    )
    heads = first_rows(first_per_user, ["kind"], [asc("doc_id")], 2, "place")
    heads = heads.select("kind", struct("doc_id", "user_id").alias("offer"))
    a = least("offer", "other")
    b = greatest("offer", "other")
    return (
        links.join(heads, "kind")
        .join(heads.toDF("other_kind", "other"), "other_kind")
        .where(col("offer.user_id") != col("other.user_id"))
        .select(
            "kind", "other_kind", a["doc_id"], b["doc_id"], a["user_id"], b["user_id"]
        )
        .toDF("kind", "other_kind", *_CHOSEN)
    )


def _allocate_in_tasks(parts: GroupedData) -> DataFrame:
    """Pair offers greedily until a pair would include a ``behind`` sentinel. Unmatched offers pair with themselves.

    The helpers are nested so that they are serialized to the executors with the task. They keep all state in flat
    arrays and identify offers by rank, as Python objects would take several times the memory.
    """

    def group_by_kind(
        values: np.ndarray, kinds: np.ndarray, kind_count: int
    ) -> list[memoryview]:
        """Return the values sorted by kind, with each kind's start and end offsets."""
        sizes = np.bincount(kinds, minlength=kind_count)
        return [
            values[np.argsort(kinds, kind="stable")].data,
            (sizes.cumsum() - sizes).data,
            sizes.cumsum().data,
        ]

    def choose_partners(offers: pd.DataFrame, links: np.ndarray) -> np.ndarray:
        """Return the rank of the partner each offer selects, or -1 if it was already matched or not processed."""
        kinds, kind_codes = np.unique(offers["kind"].to_numpy(), return_inverse=True)
        links = np.searchsorted(kinds, links[np.isin(links, kinds).all(axis=1)])
        neighbours, links_start, links_end = group_by_kind(
            links[:, ::-1].ravel(), links.ravel(), len(kinds)
        )
        queued, head, end = group_by_kind(
            np.arange(len(offers)), kind_codes, len(kinds)
        )
        alt_head = np.array(head).data
        partners = np.full(len(offers), -1)
        no_match = len(offers)
        users, is_sentinel = (
            offers[name].to_numpy().data for name in ("user_id", "behind")
        )
        doc_index = offers["item"].searchsorted(offers["item"]).data
        allocated = bytearray(len(offers))

        def find_next_available(kind: int, pos: int, excluded_user: int | None) -> int:
            while pos < end[kind] and (
                allocated[doc_index[queued[pos]]] or users[queued[pos]] == excluded_user
            ):
                pos += 1
            return pos

        def find_earliest_partner(kind: int, user: int) -> int:
            """Return the queue's earliest available offer from another user. Both cursors only move forward."""
            pos = head[kind] = find_next_available(kind, head[kind], None)
            if pos < end[kind] and users[queued[pos]] == user:
                pos = alt_head[kind] = find_next_available(
                    kind, max(pos, alt_head[kind]), user
                )
            return queued[pos] if pos < end[kind] else no_match

        for offer, kind in enumerate(kind_codes.data):
            if allocated[doc_index[offer]]:
                continue
            allocated[doc_index[offer]], best_match = True, no_match
            for link in range(links_start[kind], links_end[kind]):
                other_kind = neighbours[link]
                best_match = min(
                    best_match, find_earliest_partner(other_kind, users[offer])
                )
                # Remove links to empty queues from this kind's adjacency list.
                if head[other_kind] == end[other_kind]:
                    neighbours[link] = neighbours[links_start[kind]]
                    links_start[kind] += 1
            partner = offer if best_match == no_match else best_match
            if is_sentinel[offer] or is_sentinel[partner]:
                break
            allocated[doc_index[partner]], partners[offer] = True, partner
        return partners

    def allocate_group(rows: pd.DataFrame) -> pd.DataFrame:
        offers = rows.loc[
            ~rows["is_link"], ["item", "user_id", "kind", "behind"]
        ].sort_values("item")
        partners = choose_partners(
            offers, rows.loc[rows["is_link"], ["kind", "item"]].to_numpy()
        )
        pairs = np.flatnonzero(partners >= 0), partners[partners >= 0]
        columns = [
            offers[name].to_numpy()[side]
            for name in ("item", "user_id")
            for side in pairs
        ]
        return pd.DataFrame(dict(zip(_CHOSEN, columns)))

    return parts.applyInPandas(
        allocate_group, ", ".join(f"{name} long" for name in _CHOSEN)
    )
