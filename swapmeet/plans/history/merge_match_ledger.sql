SELECT least(streamOfferGuid, dbOfferGuid) AS guid_a, greatest(streamOfferGuid, dbOfferGuid) AS guid_b,
       min(ts) AS first_seen, max(ts) AS last_seen,
       count(*) FILTER (from_archive) AS archived, count(*) FILTER (NOT from_archive) AS published
FROM (
    SELECT streamOfferGuid, dbOfferGuid, ts, false AS from_archive FROM match_records
    UNION ALL SELECT streamOfferGuid, dbOfferGuid, written_at, true FROM archived
)
WHERE streamOfferGuid IS NOT NULL AND dbOfferGuid IS NOT NULL
GROUP BY ALL
