"""Tests for the error bounds of approximate jobs and the detection of regexes prone to catastrophic backtracking."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from math import ceil, floor

import pytest

from swapmeet.plans import history, mail, matching, topics
from swapmeet.plans.catalog import prepend_common_ctes
from swapmeet.sources.dataset import Dataset
from swapmeet.streaming.frequent_takes import FrequentTakes
from tests.compare import to_multiset, run_sql
from tests.tables import add_rows, minutes_after_noon, offer

DATA_SETS = ["sf0.1", "crowded", "empty"]


def run_exact_query(sql, data_dir):
    return list(to_multiset(run_sql(prepend_common_ctes(sql), data_dir)).elements())


@pytest.mark.concurrent
@pytest.mark.parametrize("name", DATA_SETS)
def test_active_traders_within_error_bounds(spark, data_sets, name):
    announcement_counts = Counter()
    traders_by_day = defaultdict(set)
    for day, *users in run_exact_query(
        "SELECT ts::DATE, streamUserId, dbUserId FROM announcements", data_sets[name]
    ):
        announcement_counts[day] += 1
        traders_by_day[day] |= {user for user in users if (user or 0) > 0}
    rows = history.approx_active_traders(spark, data_sets[name]).collect()
    assert sorted(row[:2] for row in rows) == sorted(announcement_counts.items())
    for day, _, daily_estimate, weekly_estimate in rows:
        weekly_traders = set().union(
            *[traders_by_day[day - timedelta(days=lag)] for lag in range(7)]
        )
        assert (daily_estimate, weekly_estimate) == pytest.approx(
            (len(traders_by_day[day]), len(weekly_traders)), rel=0.05, abs=2
        )


@pytest.mark.concurrent
@pytest.mark.parametrize("name", DATA_SETS)
def test_mail_delay_quantiles_within_error_bounds(spark, data_sets, name):
    sql = """
        SELECT ts::DATE, list_sort(list(floor((epoch_us(first_sent_at) - epoch_us(ts)) / 1000)::BIGINT))
        FROM tried_messages JOIN match_records USING (msg_partition, msg_offset) WHERE successes > 0 GROUP BY 1
    """
    delays = dict(run_exact_query(sql, data_sets[name]))
    rows = mail.approx_mail_delay_quantiles(spark, data_sets[name]).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (day, len(values), values[-1]) for day, values in delays.items()
    )
    for day, count, _, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert (
                estimate
                in delays[day][
                    max(floor((quantile - 0.005) * count) - 1, 0) : ceil(
                        (quantile + 0.005) * count
                    )
                    + 1
                ]
            )


@pytest.mark.concurrent
@pytest.mark.parametrize("name", DATA_SETS)
def test_frequent_takes_within_error_bounds(spark, data_sets, name):
    counts = dict(
        run_exact_query(
            "SELECT take, count(*) FROM offer_rows WHERE take IS NOT NULL GROUP BY 1",
            data_sets[name],
        )
    )
    total = sum(counts.values())
    rows = topics.approx_frequent_takes(spark, data_sets[name]).collect()
    assert {take for take, count in counts.items() if count >= 0.002 * total} <= {
        row.take for row in rows
    }
    for take, estimate, total_rows in rows:
        assert (
            counts[take] >= 0.001 * total
            and abs(estimate - counts[take]) <= 0.0005 * total
            and total_rows == total
        )


def test_frequent_takes_summary_stays_bounded_across_batches(spark, tmp_path):
    rng = random.Random(3)
    counts = Counter()
    output = str(tmp_path / "out")
    tracker = FrequentTakes(spark, output, counters=9)
    for batch_id, hot_take in enumerate(["early", "", "late"]):
        takes = [
            rng.choice([hot_take, "steady", f"rare {rng.randrange(40)}"])
            for _ in range(200)
        ]
        counts.update(takes)
        topic_rows = [
            (batch_id, offset, minutes_after_noon(0), offer("g", 1, "x", take))
            for offset, take in enumerate(takes)
        ]
        data_dir = add_rows(tmp_path, offer_topic=topic_rows)
        estimates = {
            row.take: row.estimate
            for row in tracker.drain(Dataset(spark, data_dir).offer_topic).collect()
        }
        assert tracker.summaries.read_batch(batch_id).count() <= 10
        assert all(
            0 <= count - estimates.get(take, 0) <= counts.total() / 10
            for take, count in counts.items()
        )
    assert {row.total_rows for row in tracker.read().collect()} == {600}


PATTERNS_BY_HAZARD = {
    "nested_repeat": [
        *["(a+)+$", r"(\w+\s?)*$", "^(([a-z])+.)+[A-Z]$", "(.*a){20}"],
        *["(x+x+)+y", "((a*))*b", "(.*,){6}x", r"(\s*,\s*)+x"],
    ],
    "repeated_choice": ["(a|aa)+$", r"^(\w|\d)*!", "(?:saw|.)*axe"],
    "many_options": ["a?" * 30 + "a" * 30],
    "too_many_steps": [
        ".*.*.*x",
        "a.*e.*o.*x",
        r"\w*\w*\w*!",
        r"\s*\s*\s*x",
        ".*.*=.*.*;",
        r"\d+\d+\d+$",
    ],
    "grapheme_boundary": [r"a\b{g}?b"],
    None: [
        *[
            "",
            "saw",
            ".*",
            ".+",
            "^.{300,}",
            "acme.*saw",
            "used.*red.*bike",
            ".*saw.*",
            r"\bacme\s+saws?\b",
        ],
        *[
            "^(used )?[Aa]cme",
            "(new|mint) acme",
            r"[a-z]\d{2,3}",
            r"(\d+,)*\d+",
            "(ab)+",
            r"\(a+\)+",
            "[(a+)+]",
        ],
        *[
            r"\w+ \w+ \w+ \w+",
            r"acme\s+red\s+hand\s+saw",
            "a.*b|c.*d|e.*f",
            r"\d+\.\d+\.\d+",
            "(a|b) (saw)+",
        ],
    ],
}


def test_runaway_patterns_are_quarantined(spark, tmp_path):
    expected = {
        take: hazard for hazard, takes in PATTERNS_BY_HAZARD.items() for take in takes
    }
    stored_offers = [
        (doc_id, None, 1, "a" * 16_000, take, None)
        for doc_id, take in enumerate([*expected, "(invalid", None])
    ]
    data_dir = add_rows(
        tmp_path,
        stored_offers=stored_offers,
        offer_topic=[(0, 0, minutes_after_noon(0), offer("g", 2, "saw", "(b+)+c"))],
    )
    expected["(b+)+c"] = "nested_repeat"
    screened_df = matching.screen_runaway_patterns(
        spark, data_dir, str(tmp_path / "out")
    )
    assert dict(screened_df.select("take", "hazard").collect()) == expected
    quarantined = {
        row.take
        for row in spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()
    }
    assert quarantined == {take for take, hazard in expected.items() if hazard}


def test_stored_and_topic_sample_patterns_are_not_quarantined(spark, data_sets):
    table_paths = {
        name: f"{data_sets['sf0.1']}/{name}.parquet"
        for name in ("stored_offers", "offer_topic")
    }
    assert (
        matching.screen_runaway_patterns(spark, table_paths)
        .filter("quarantined")
        .collect()
        == []
    )


def test_distinguishes_pending_runaway_patterns_from_similar_safe_patterns(
    spark, data_sets
):
    screened_rows = (
        matching.screen_runaway_patterns(spark, data_sets["sf0.1"])
        .select("take", "quarantined")
        .collect()
    )
    unsafe = [
        r"\w*\s*" * 6,
        ".*" * 5,
        "(.{1,4}){1,",
        r"(\w+ ?)*?",
        "(.* ){1",
        r"(\w|[a-z]| ){1,",
        "(([a-z]+)+ ?)+",
    ]
    safe = [
        r"(\w+ ){1,4}",
        r"(\d{1,3}\.){",
        "[(.*)+]+!",
        r"\([a-z]+\)+!",
        "(?:very )*?",
        r"( \d+)+$",
        r"\s*\d*$",
    ]
    quarantine_flags = {
        fragment: {flag for take, flag in screened_rows if fragment in take}
        for fragment in unsafe + safe
    }
    assert quarantine_flags == dict.fromkeys(unsafe, {True}) | dict.fromkeys(
        safe, {False}
    )
