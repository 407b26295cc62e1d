"""Tests that models outperform their baselines on held-out data without data leakage."""

import math
import re
from collections import Counter, defaultdict
from statistics import mean

import numpy as np
import pytest

from swapmeet.functions.times import parse_time
from swapmeet.plans import learning
from swapmeet.plans.catalog import prepend_common_ctes
from swapmeet.plans.learning.categories import assign_categories
from swapmeet.plans.learning.match_chance import score_offers
from swapmeet.sources.dataset import Dataset
from tests.compare import to_multiset, run_sql
from tests.tables import add_rows, make_low_cardinality_tables, payload, read_rows

SPLIT_TIME = parse_time("2024-03-22")
HELD_OUT_LABELS_SQL = """
    SELECT offerGuid, max(coalesce(m.ts BETWEEN o.ts AND o.ts + INTERVAL 24 HOURS, false))::INT
    FROM (SELECT offerGuid, min(ts) AS ts FROM offer_rows WHERE offerGuid IS NOT NULL GROUP BY 1) o
    LEFT JOIN match_rows m ON streamOfferGuid = offerGuid
    WHERE o.ts >= '2024-03-22' GROUP BY 1
"""


def read_quality_metrics(spark, output):
    return spark.read.parquet(str(output / "quality")).first()


def test_match_model_ranks_held_out_offers(spark, data_sets, tmp_path):
    data_dir = data_sets["sf0.1"]
    rows = learning.predict_offer_match(spark, data_dir, str(tmp_path)).collect()
    assert Counter(row[:2] for row in rows) == to_multiset(
        run_sql(prepend_common_ctes(HELD_OUT_LABELS_SQL), data_dir)
    )
    negative_scores, positive_scores = (
        np.array([row.probability for row in rows if row.label == label])
        for label in (0, 1)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc > 0.64
    assert read_quality_metrics(spark, tmp_path).area_under_roc == pytest.approx(
        auc, abs=0.01
    )

    offer_terms = [("acme saw", "gift voucher"), ("ACME SAW", "(new|mint) zeta")]
    new_offers_df = spark.createDataFrame(offer_terms, "give string, take string")
    scored_df = score_offers(
        new_offers_df,
        Dataset(spark, data_dir).offers.scan(spark),
        str(tmp_path / "model"),
    )
    probabilities = dict(scored_df.select("give", "probability").collect())
    assert 0 <= probabilities["ACME SAW"] < probabilities["acme saw"] <= 1


def test_match_model_ignores_held_out_labels(spark, data_sets, tmp_path):
    before = learning.predict_offer_match(spark, data_sets["sf0.01"]).collect()
    match_events = [
        (SPLIT_TIME.replace(day=day), payload(streamOfferGuid=guid))
        for guid, *_ in before
        for day in range(22, 30)
    ]
    match_rows = [(99, offset, *event) for offset, event in enumerate(match_events)]
    tables = {
        name: read_rows(data_sets["sf0.01"], name)
        for name in ("stored_offers", "offer_topic", "match_topic")
    }
    tables["match_topic"] += match_rows
    after = learning.predict_offer_match(spark, add_rows(tmp_path, **tables)).collect()
    assert {row.label for row in after} == {1}
    probabilities_before = {row.offer_guid: row.probability for row in before}
    assert {row.offer_guid: row.probability for row in after} == pytest.approx(
        probabilities_before
    )


def test_match_model_predicts_zero_without_positive_labels(spark, data_sets, tmp_path):
    tables = {
        name: read_rows(data_sets["sf0.001"], name)
        for name in ("stored_offers", "offer_topic")
    }
    rows = learning.predict_offer_match(
        spark, add_rows(tmp_path, match_topic=[], **tables)
    ).collect()
    assert {row[1:] for row in rows} == {(0, 0.0)}


@pytest.mark.concurrent
@pytest.mark.parametrize("name", ["sf0.01", "crowded", "empty"])
def test_recommendations_are_complete_and_beat_popularity_baseline(
    spark, data_sets, tmp_path, name
):
    takes_by_user = defaultdict(set)
    for _, _, user, _, take, _ in read_rows(data_sets[name], "stored_offers"):
        if (user or 0) > 0 and take is not None:
            takes_by_user[user].add(take)
    popularity = Counter(take for takes in takes_by_user.values() for take in takes)
    ranked_takes = sorted(popularity, key=lambda take: (-popularity[take], take))

    recs_by_user = defaultdict(list)
    for row in sorted(
        learning.recommend_takes(spark, data_sets[name], str(tmp_path)).collect()
    ):
        recs_by_user[row.user_id].append(row)
    for user, seen in takes_by_user.items():
        takes, scores = {row.take for row in recs_by_user[user]}, [
            row.score for row in recs_by_user[user]
        ]
        assert (
            len(takes) == min(10, len(ranked_takes) - len(seen))
            and takes <= popularity.keys() - seen
        )
        assert [row.rec_rank for row in recs_by_user[user]] == list(
            range(1, len(takes) + 1)
        )
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )

    held_out = to_multiset(
        run_sql(
            prepend_common_ctes("SELECT DISTINCT userId, take FROM offer_rows"),
            data_sets[name],
        )
    )
    hits = sum(
        held_out[user, row.take] for user in recs_by_user for row in recs_by_user[user]
    )
    baseline_hits = sum(
        held_out[user, take]
        for user, seen in takes_by_user.items()
        for take in [t for t in ranked_takes if t not in seen][:10]
    )
    assert read_quality_metrics(spark, tmp_path) == (hits, baseline_hits)
    assert hits > baseline_hits or len(takes_by_user) < 500


def extract_unique_words(text):
    return frozenset(re.findall(r"(?:[^\W\d_]|[0-9])+", text.lower()))


@pytest.mark.concurrent
@pytest.mark.parametrize("name", ["sf0.01", "crowded", "empty"])
def test_clustering_groups_similar_goods(spark, data_sets, name):
    rows = learning.cluster_gives(spark, data_sets[name]).collect()
    stored_offers = read_rows(data_sets[name], "stored_offers")
    give_counts = Counter(
        give
        for _, _, user, give, *_ in stored_offers
        if (user or 0) > 0 and give is not None
    )
    assert sorted(row[:2] for row in rows) == sorted(give_counts.items())
    assert all(
        row.category in (range(50) if extract_unique_words(row.give) else [None])
        for row in rows
    )
    assert len({(extract_unique_words(row.give), row.category) for row in rows}) == len(
        {extract_unique_words(row.give) for row in rows}
    )

    clustered_rows = [row for row in rows if row.category is not None]
    if len(clustered_rows) >= 1000:
        word_sets = [extract_unique_words(row.give) for row in clustered_rows]
        labels = np.array([row.category for row in clustered_rows])
        jaccard = np.array(
            [[len(a & b) / len(a | b) for b in word_sets] for a in word_sets]
        )
        off_diagonal = ~np.eye(len(word_sets), dtype=bool)
        same_cluster = (labels[:, None] == labels) & off_diagonal
        intra_cluster_similarity = (
            (jaccard * same_cluster).sum(axis=1)
            / np.maximum(same_cluster.sum(axis=1), 1)
        ).mean()
        assert intra_cluster_similarity >= 8 * jaccard[off_diagonal].mean()
        assert np.bincount(labels).max() <= len(clustered_rows) / 4


def test_clusters_are_balanced_on_largest_sample(spark, data_sets, tmp_path):
    sizes = Counter(
        row.category
        for row in learning.cluster_gives(
            spark, data_sets["sf0.1"], str(tmp_path)
        ).collect()
    )
    top_words = {
        row.word
        for row in spark.read.parquet(str(tmp_path / "typical_words"))
        .filter("rank = 1")
        .collect()
    }
    assert max(sizes.values()) <= sizes.total() / 4, (sizes.most_common(3), top_words)
    assert top_words.isdisjoint({"barely", "used"})


def test_saved_model_assigns_categories_to_new_goods(spark, data_sets, tmp_path):
    learning.cluster_gives(spark, data_sets["sf0.01"], str(tmp_path))
    top_words = (
        spark.read.parquet(str(tmp_path / "typical_words")).filter("rank = 1").collect()
    )
    assert len(top_words) == 50 and "used" not in {row.word for row in top_words}
    new_goods_df = spark.createDataFrame(
        [(f"used Unheardof {row.word.upper()}",) for row in top_words], "give string"
    )
    assigned_df = assign_categories(
        new_goods_df, spark.read.parquet(str(tmp_path / "model"))
    )
    assert dict(assigned_df.collect()) == {
        f"used Unheardof {row.word.upper()}": row.category for row in top_words
    }


def test_forecast_beats_mean_baseline(spark, data_sets, tmp_path):
    records = {row[:3] for row in read_rows(data_sets["sf0.1"], "offer_topic")}
    hourly_counts = Counter(
        ts.replace(minute=0, second=0, microsecond=0) for _, _, ts in records
    )
    train_mean = sum(
        count for hour, count in hourly_counts.items() if hour < SPLIT_TIME
    ) / ((SPLIT_TIME - min(hourly_counts)).total_seconds() / 3600)
    rows = list(
        to_multiset(
            learning.forecast_offer_load(spark, data_sets["sf0.1"], str(tmp_path))
        )
    )
    assert (
        len(rows) == 168
        and min(rows)[0] == SPLIT_TIME
        and all(actual == hourly_counts[hour] for hour, actual, _ in rows)
    )
    mse = mean((a - f) ** 2 for _, a, f in rows)
    baseline_mse = mean((a - train_mean) ** 2 for _, a, _ in rows)
    assert mse < baseline_mse
    assert tuple(read_quality_metrics(spark, tmp_path)) == pytest.approx(
        (mse, baseline_mse)
    )


def test_forecast_ignores_held_out_data(spark, data_sets, tmp_path):
    train_dir = add_rows(
        tmp_path,
        offer_topic=[
            row
            for row in make_low_cardinality_tables(seed=1)["offer_topic"]
            if row[2] < SPLIT_TIME
        ],
    )
    full_data_forecast_df = learning.forecast_offer_load(spark, data_sets["crowded"])
    assert to_multiset(full_data_forecast_df.drop("actual")) == to_multiset(
        learning.forecast_offer_load(spark, train_dir).drop("actual")
    )


def test_forecast_is_zero_without_training_data(spark, data_sets):
    assert to_multiset(
        learning.forecast_offer_load(spark, data_sets["empty"]).drop("hour_start")
    ) == {(0, 0.0): 168}
