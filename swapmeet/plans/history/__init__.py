"""Maintenance, audit and reporting jobs for the history of published matches."""

from swapmeet.plans.history.audits import (
    audit_published_matches,
    find_outdated_contacts,
    find_stale_matches,
)
from swapmeet.plans.history.reports import (
    approx_active_traders,
    archive_volume_report,
    daily_offer_funnel,
    trader_communities,
    user_match_summary,
)
from swapmeet.plans.history.upkeep import (
    compact_match_archive,
    erase_deleted_users,
    merge_match_ledger,
)

__all__ = [
    "approx_active_traders",
    "archive_volume_report",
    "audit_published_matches",
    "compact_match_archive",
    "daily_offer_funnel",
    "erase_deleted_users",
    "find_outdated_contacts",
    "find_stale_matches",
    "merge_match_ledger",
    "trader_communities",
    "user_match_summary",
]
