WITH versions AS (
    SELECT offer_guid, list([give, take]) AS texts
    FROM (
        SELECT offer_guid, give, take FROM latest_edits
        UNION SELECT offer_guid, give, take FROM offers ANTI JOIN latest_edits USING (offer_guid)
    )
    GROUP BY offer_guid
)
SELECT msg_partition, msg_offset, streamOfferGuid, dbOfferGuid,
       CASE WHEN s.texts IS NULL THEN 'gone' WHEN list_contains(s.texts, [streamGive, streamTake]) THEN 'current'
            ELSE 'edited' END AS stream_state,
       CASE WHEN d.texts IS NULL THEN 'gone' WHEN list_contains(d.texts, [dbGive, dbTake]) THEN 'current'
            ELSE 'edited' END AS db_state
FROM match_records
LEFT JOIN versions s ON s.offer_guid = streamOfferGuid
LEFT JOIN versions d ON d.offer_guid = dbOfferGuid
WHERE streamOfferGuid IS NOT NULL AND dbOfferGuid IS NOT NULL AND (stream_state <> 'current' OR db_state <> 'current')
