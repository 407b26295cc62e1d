SELECT recipient, own_guid, partner_guid, min(ts) AS first_ts, count(*) - 1 AS suppressed
FROM match_sides
WHERE recipient IS NOT NULL AND own_guid IS NOT NULL AND partner_guid IS NOT NULL
GROUP BY ALL
