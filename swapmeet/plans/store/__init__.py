"""Jobs that read, audit and maintain the stored offers and users."""

from swapmeet.plans.store.audits import (
    audit_stored_offers,
    find_reposted_offers,
    link_duplicate_accounts,
)
from swapmeet.plans.store.legacy import migrate_legacy_offers, scan_legacy_documents
from swapmeet.plans.store.reading import (
    preview_store,
    publish_stored_offers,
    scan_offers,
    scan_users,
)
from swapmeet.plans.store.upkeep import (
    apply_user_changes,
    refresh_offer_cache,
    upsert_offer_stream,
)

__all__ = [
    "apply_user_changes",
    "audit_stored_offers",
    "find_reposted_offers",
    "link_duplicate_accounts",
    "migrate_legacy_offers",
    "preview_store",
    "publish_stored_offers",
    "refresh_offer_cache",
    "scan_legacy_documents",
    "scan_offers",
    "scan_users",
    "upsert_offer_stream",
]
