"""Batch jobs for two-way matching and its variants."""

from swapmeet.plans.matching.batch import (
    backfill_missed_matches,
    estimate_match_volume,
    match_enriched,
    match_whole_store,
)
from swapmeet.plans.matching.by_sql import match_offers_by_sql
from swapmeet.plans.matching.edits import (
    match_and_upsert_replay,
    match_changes_after_upserts,
)
from swapmeet.plans.matching.patterns import (
    accepted_term_pairs,
    screen_runaway_patterns,
)
from swapmeet.plans.matching.variants import match_ignoring_case, top_matches_per_offer

__all__ = [
    "accepted_term_pairs",
    "backfill_missed_matches",
    "estimate_match_volume",
    "match_and_upsert_replay",
    "match_changes_after_upserts",
    "match_enriched",
    "match_ignoring_case",
    "match_offers_by_sql",
    "match_whole_store",
    "screen_runaway_patterns",
    "top_matches_per_offer",
]
