"""Jobs for scheduling outgoing mail and tracking its delivery."""

from swapmeet.plans.mail.delivery import (
    approx_mail_delay_quantiles,
    mail_delivery_by_domain,
    notification_error_queue,
    reconcile_notifications,
    suppress_dead_mailboxes,
)
from swapmeet.plans.mail.outgoing import (
    daily_match_digest,
    schedule_mail_retries,
    throttle_notifications,
)

__all__ = [
    "approx_mail_delay_quantiles",
    "daily_match_digest",
    "mail_delivery_by_domain",
    "notification_error_queue",
    "reconcile_notifications",
    "schedule_mail_retries",
    "suppress_dead_mailboxes",
    "throttle_notifications",
]
