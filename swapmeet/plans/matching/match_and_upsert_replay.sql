WITH arrivals AS (SELECT *, row_number() OVER (ORDER BY ts, msg_partition, msg_offset) AS turn FROM offer_records),
entries AS (
    SELECT offer_guid, user_id, give, take, 0 AS turn FROM offers
    UNION ALL SELECT offerGuid, userId, give, take, turn FROM arrivals WHERE offerGuid IS NOT NULL AND userId > 0
)
SELECT msg_partition, msg_offset, offerGuid AS streamOfferGuid,
       e.offer_guid AS dbOfferGuid, e.user_id AS dbUserId, e.give AS dbGive, e.take AS dbTake
FROM arrivals a
JOIN suiting_texts s USING (give, take)
JOIN entries e ON e.give = s.other_give AND e.take = s.other_take AND e.turn < a.turn
WHERE coalesce(offerGuid <> e.offer_guid, true)
  AND NOT EXISTS (FROM entries n WHERE n.offer_guid = e.offer_guid AND n.turn > e.turn AND n.turn < a.turn)
