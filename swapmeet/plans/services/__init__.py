"""Jobs that run each streaming service until it has consumed all available records in a dataset's topics."""

from swapmeet.plans.services.consumers import (
    archive_match_stream,
    archive_match_stream_by_day,
    increment_counter_stream,
    notify_each_pair_once,
    notify_match_stream,
)
from swapmeet.plans.services.matcher import (
    enrich_offer_stream,
    match_archive_notify_chain,
    match_fresh_offers,
    match_offer_stream,
    match_offer_stream_plain,
    match_offer_stream_snapshot,
    match_recent_offers,
    match_stream_changing_users,
    match_stream_from_cache,
)

__all__ = [
    "archive_match_stream",
    "archive_match_stream_by_day",
    "enrich_offer_stream",
    "increment_counter_stream",
    "match_archive_notify_chain",
    "match_fresh_offers",
    "match_offer_stream",
    "match_offer_stream_plain",
    "match_offer_stream_snapshot",
    "match_recent_offers",
    "match_stream_changing_users",
    "match_stream_from_cache",
    "notify_each_pair_once",
    "notify_match_stream",
]
