WITH polls AS (
    SELECT TIMESTAMPTZ '2024-03-01 00:00:00+00' + to_days(unnest([0, 7, 14, 21])) AS polled_at
), polled_edits AS (
    SELECT polled_at, offerGuid AS offer_guid, userId AS user_id, give, take, ts AS updated_at
    FROM polls JOIN offer_records ON ts < polled_at
    WHERE offerGuid IS NOT NULL AND userId > 0
    QUALIFY row_number() OVER (PARTITION BY polled_at, offerGuid ORDER BY (ts, msg_partition, msg_offset) DESC) = 1
), polled_offers AS (
    SELECT * FROM (
        SELECT polled_at, offer_guid, user_id, give, take, updated_at
        FROM polls JOIN offers ON updated_at < polled_at ANTI JOIN polled_edits USING (polled_at, offer_guid)
        UNION ALL SELECT * FROM polled_edits
    )
    WHERE updated_at >= polled_at - INTERVAL 1 MONTH
), polled_users AS (
    SELECT * FROM polls JOIN user_versions ON change_id IS NULL OR updated_at < polled_at
    QUALIFY row_number() OVER (PARTITION BY polled_at, doc_id ORDER BY change_id DESC NULLS LAST) = 1
        AND op <> 'delete' AND user_id > 0
), arrivals AS (
    SELECT *, (SELECT coalesce(max(polled_at) FILTER (polled_at <= ts), min(polled_at)) FROM polls) AS polled_at
    FROM offer_records
)
SELECT msg_partition, msg_offset, r.polled_at,
       r.offerGuid AS streamOfferGuid, r.userId AS streamUserId, r.give AS streamGive, r.take AS streamTake,
       o.offer_guid AS dbOfferGuid, o.user_id AS dbUserId, o.give AS dbGive, o.take AS dbTake,
       s.email AS streamEmail, s.fname AS streamFname, s.lname AS streamLname,
       d.email AS dbEmail, d.fname AS dbFname, d.lname AS dbLname
FROM arrivals r
JOIN suiting_texts t USING (give, take)
JOIN polled_offers o ON o.polled_at = r.polled_at AND o.give = t.other_give AND o.take = t.other_take
LEFT JOIN polled_users s ON s.polled_at = r.polled_at AND s.user_id = r.userId
LEFT JOIN polled_users d ON d.polled_at = r.polled_at AND d.user_id = o.user_id
