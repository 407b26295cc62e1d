"""Tests that work scales with input and output size under skew: popular goods, heavy users and frequent updates."""

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    format_string,
    get,
    lit,
    md5,
    spark_partition_id,
    substring,
    when,
)

from swapmeet.operators import allocation, joins, pattern_join, rings
from swapmeet.operators.graph import parts, strong_components
from swapmeet.operators.market import Market
from swapmeet.plans.learning import recommendations
from swapmeet.plans.market import demand, goods
from swapmeet.plans.matching import edits
from tests.compare import to_multiset
from tests.tables import add_rows, offer, make_topic_rows


def spy_on_calls(monkeypatch, module, func_name: str, metric_fn) -> list:
    """Patch a function and return a list that collects ``metric_fn(result, *args)`` for each call."""
    original, metrics = getattr(module, func_name), []

    def wrapper(*args):
        result = original(*args)
        metrics.append(metric_fn(result, *args))
        return result

    monkeypatch.setattr(module, func_name, wrapper)
    return metrics


def test_allocation_needs_few_passes_when_heavy_user_heads_long_queues(
    spark, monkeypatch
):
    passes = spy_on_calls(monkeypatch, allocation, "_fronts", lambda *_: 1)
    id_col = col("id")
    goods_array = lit(["saw", "tent"])
    offers_df = spark.range(600_000).select(
        id_col.alias("doc_id"),
        when(id_col < 280_000, 1).otherwise(id_col).alias("user_id"),
        goods_array[id_col % 2].alias("give"),
        goods_array[1 - id_col % 2].alias("take"),
    )
    gap_counts_df = (
        allocation.allocate_partners(offers_df)
        .groupBy(col("b_doc_id") - col("a_doc_id"))
        .count()
    )
    assert dict(gap_counts_df.collect()) == {
        280_001: 140_000,
        279_999: 140_000,
        1: 20_000,
    }
    assert 1 <= len(passes) <= 2


def test_only_contended_tail_of_long_queues_is_allocated_in_task(spark, monkeypatch):
    queued_counts = spy_on_calls(
        monkeypatch,
        allocation,
        "_fronts",
        lambda df, *_: df.where("not is_link").count(),
    )
    offer_terms = [("saw", "tent"), ("tent", "saw")] * 300 + [("pot", "pot")] * 301
    offer_terms += [("axe", "rope")] * 200 + [("rope", "axe")] * 150
    rows = [
        (doc_id, 590 if doc_id == 591 else doc_id, *terms)
        for doc_id, terms in enumerate(offer_terms)
    ]
    offers_df = spark.createDataFrame(
        rows, "doc_id long, user_id long, give string, take string"
    )
    expected = [
        (doc_id, doc_id + 1) for doc_id in [*range(0, 590, 2), *range(594, 900, 2)]
    ] + [(590, 593), (591, 592)]
    expected += [(doc_id, doc_id + 200) for doc_id in range(901, 1051)]
    assert to_multiset(
        allocation.allocate_partners(offers_df, 100).select("a_doc_id", "b_doc_id")
    ) == dict.fromkeys(expected, 1)
    assert queued_counts == [10]


def test_disjoint_rings_on_hot_keys_avoid_full_enumeration(spark, monkeypatch):
    candidate_counts = spy_on_calls(
        monkeypatch, rings, "choose_disjoint", lambda _, df, *args: df.count()
    )
    id_col = col("id")
    routes_df = spark.range(300_000).select(
        id_col, id_col, id_col % 3, (id_col + 1) % 3
    )
    rings_df = rings.find_disjoint_rings(
        routes_df.toDF("doc_id", "user_id", "has", "wants")
    )
    assert to_multiset(
        rings_df.selectExpr(
            "pmod(b_doc_id - a_doc_id, 3)", "pmod(c_doc_id - b_doc_id, 3)"
        )
    ) == {(1, 1): 100_000}
    assert (
        rings_df.select(explode(array("*"))).distinct().count() == 300_000
        and sum(candidate_counts) < 110_000
    )


def test_short_regex_alternatives_use_lookup_instead_of_full_scan(spark, monkeypatch):
    candidate_counts = spy_on_calls(
        monkeypatch, pattern_join, "_candidates", lambda df, *_: df.count()
    )
    monkeypatch.delattr(pattern_join, "_lane_by_lane")
    item_name = format_string(
        "%s radio", substring(md5(col("id").cast("string")), 1, 10)
    )
    takes_df = (
        spark.range(20_000)
        .select("id", concat(item_name, lit(r"|tv|^\d{3}$")))
        .toDF("take_id", "take")
    )
    gives_df = spark.range(20_000).select(
        "id", coalesce(get(lit(["old tv", "123"]), col("id")), item_name)
    )
    assert (
        pattern_join.join_patterns(
            takes_df, gives_df.toDF("give_id", "give")
        ).pairs.count()
        == 3 * 20_000 - 2
    )
    assert sum(candidate_counts) < 2 * 20_000


def test_replay_limits_join_fanout_for_frequently_updated_offer(
    spark, monkeypatch, tmp_path
):
    pair_counts = spy_on_calls(
        monkeypatch, edits, "match_offers", lambda df, *_: df.count()
    )
    payload_pairs = [
        (offer("hot", 1, f"saw {i}", "tent"), offer(f"g{i}", 2, "tent", "saw"))
        for i in range(300)
    ]
    data_dir = add_rows(
        tmp_path, stored_offers=[], offer_topic=make_topic_rows(*sum(payload_pairs, ()))
    )
    matches_df = edits.match_and_upsert_replay(spark, data_dir).where(
        "dbOfferGuid = 'hot'"
    )
    assert to_multiset(matches_df.select("streamOfferGuid", "dbGive")) == {
        (f"g{i}", f"saw {i}"): 1 for i in range(300)
    }
    assert pair_counts[0] < 300 * 300 + 20 * 300


def test_equivalent_broad_patterns_do_not_multiply_routes(spark):
    saw_offers = [
        (doc_id, doc_id, f"saw <{doc_id}>", "tent" if doc_id == 7 else "pot")
        for doc_id in range(600)
    ]
    broad_offers = [
        (doc_id, doc_id, "pot" if doc_id > 600 else "axe", f"saw|<{doc_id}>")
        for doc_id in range(600, 640)
    ]
    schema = "doc_id long, user_id long, give string, take string"
    routes_df = Market(
        spark.createDataFrame(
            [*saw_offers, *broad_offers, (640, 640, "tent", "axe")], schema
        )
    ).routes()
    assert routes_df.count() <= 2 * 641
    assert to_multiset(rings.find_three_way_rings(routes_df)) == {
        (7, 640, 600, 7, 640, 600): 1
    }


def test_one_way_routes_are_pruned_before_join_despite_undersized_bloom_filter(
    spark, monkeypatch
):
    join_input_counts = spy_on_calls(
        monkeypatch, demand, "join_summary", lambda _, df, *args: df.count()
    )
    id_col = col("id")
    monkeypatch.setattr(joins, "MAX_SIEVE_WORDS", 16)
    chain_df = (
        spark.range(20_000)
        .select(id_col, id_col, id_col, id_col + 1)
        .toDF("doc_id", "user_id", "has", "wants")
    )
    reverse_df = spark.createDataFrame(
        [(-1, -1, 6, 5), (-2, 9, 10, 9), (-3, 1, 3, 3), (-4, 2, 3, 3)], chain_df.schema
    )
    assert to_multiset(
        demand._matched_with_another_user(chain_df.union(reverse_df))
    ) == {(5,): 1, (-1,): 1, (-3,): 1, (-4,): 1}
    assert join_input_counts[0] < 1000


def test_giant_component_propagates_one_label_per_node_and_direction(
    spark, monkeypatch
):
    label_updates = spy_on_calls(
        monkeypatch,
        strong_components,
        "materialize_measured",
        lambda result, *_: result[0].where("changed"),
    )
    node = col("id") % 4096
    edges_df = (
        spark.range(16 * 4096)
        .select(node, (16 * node + expr("id div 4096")) % 4096)
        .toDF("source", "target")
    )
    sizes_df = (
        strong_components.strongly_connected_components(edges_df)
        .groupBy("component")
        .count()
    )
    assert to_multiset(sizes_df.select("count")) == {(4096,): 1}
    assert sum(df.count() for df in label_updates) <= 2 * 4096


def test_hottest_channels_are_still_broadcast_when_limit_is_exceeded(
    spark, monkeypatch, tmp_path
):
    split_counts = spy_on_calls(
        monkeypatch,
        goods,
        "_split_by_load",
        lambda result, *_: [df.count() for df in result[1:]],
    )
    monkeypatch.setattr(goods, "MAX_BROADCAST_CHANNELS", 2)
    offer_terms = [
        pair
        for item in range(9)
        for pair in [("voucher", f"<{item}>"), (f"<{item}>", "voucher")]
    ]
    data_dir = add_rows(
        tmp_path,
        stored_offers=[
            (doc_id, None, 1, *terms, None) for doc_id, terms in enumerate(offer_terms)
        ],
    )
    voucher_score = 0.1
    for _ in range(3):
        voucher_score = 0.015 + 0.85 * (1 - voucher_score)
    expected = {"voucher": voucher_score} | {
        f"<{item}>": (1 - voucher_score) / 9 for item in range(9)
    }
    assert dict(
        goods.rank_goods_by_desire(spark, data_dir, steps=3).collect()
    ) == pytest.approx(expected)
    assert split_counts == [[19, 9]]


def test_small_components_are_not_packed_to_max_group_size(spark):
    df = spark.range(150_000 * spark.sparkContext.defaultParallelism).select(
        expr("id div 100").alias("part")
    )
    small_groups, large_df = parts.split_parts(df, allocation.MAX_QUEUED_ROWS)
    assert (
        large_df is None
        and small_groups.count().agg(F.max("count")).first()[0] < 75_000
    )


def test_allocation_peak_memory_per_offer_is_bounded():
    allocate = allocation._allocate_in_tasks(
        SimpleNamespace(applyInPandas=lambda func, _: func)
    )
    doc_ids = np.arange(20_000)
    offers_pdf = pd.DataFrame(
        {
            "kind": doc_ids,
            "item": doc_ids,
            "user_id": doc_ids,
            "is_link": False,
            "behind": False,
        }
    )
    input_pdf = pd.concat(
        [offers_pdf, offers_pdf[::2].assign(item=doc_ids[1::2], is_link=True)],
        ignore_index=True,
    )
    tracemalloc.start()
    try:
        pairs_pdf, (_, peak_bytes) = (
            allocate(input_pdf),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert (
        pairs_pdf[["a_doc_id", "b_doc_id"]].to_numpy().tolist()
        == doc_ids.reshape(-1, 2).tolist()
    )
    assert peak_bytes < 300 * len(doc_ids)


def test_candidates_scored_per_task_are_bounded_for_heavy_user(
    spark, monkeypatch, tmp_path
):
    def get_max_partition_rows(_, df, *args):
        return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]

    max_row_counts = spy_on_calls(
        monkeypatch, recommendations, "first_rows", get_max_partition_rows
    )
    monkeypatch.setattr(recommendations, "_CANDIDATES_PER_TASK", 500, raising=False)
    rows = [
        (
            doc_id,
            None,
            doc_id if doc_id % 10 else 1000,
            "pot",
            f"brand{doc_id // 10} {doc_id}",
            None,
        )
        for doc_id in range(500)
    ]
    data_dir = add_rows(tmp_path, stored_offers=rows, offer_topic=[])
    assert recommendations.recommend_takes(spark, data_dir).count() == 10 * 451
    assert max_row_counts[-1] <= 500
