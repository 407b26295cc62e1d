WITH marked AS (
    SELECT *, lag((userId, give, take)) OVER edits IS DISTINCT FROM (userId, give, take) AS opens
    FROM offer_records
    WHERE offerGuid IS NOT NULL
    WINDOW edits AS (PARTITION BY offerGuid ORDER BY ts, msg_partition, msg_offset)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY offerGuid ORDER BY ts, msg_partition, msg_offset) AS version
    FROM marked
)
SELECT offerGuid AS offer_guid, version, userId AS user_id, give, take, min(ts) AS valid_from,
       lead(min(ts)) OVER (PARTITION BY offerGuid ORDER BY version) AS valid_to, count(*) AS records
FROM numbered
GROUP BY offerGuid, version, userId, give, take
