"""Health checks and traffic metrics for the offer and match topics."""

from swapmeet.plans.topics.health import (
    decode_offers,
    payload_field_drift,
    topic_lateness,
    topic_offset_gaps,
    validate_offer_topic,
)
from swapmeet.plans.topics.traffic import (
    approx_frequent_takes,
    count_stream_batches,
    hourly_offer_activity,
    offer_flood_alerts,
    offer_match_latency,
    offer_version_history,
    posting_sessions,
)

__all__ = [
    "approx_frequent_takes",
    "count_stream_batches",
    "decode_offers",
    "hourly_offer_activity",
    "offer_flood_alerts",
    "offer_match_latency",
    "offer_version_history",
    "payload_field_drift",
    "posting_sessions",
    "topic_lateness",
    "topic_offset_gaps",
    "validate_offer_topic",
]
