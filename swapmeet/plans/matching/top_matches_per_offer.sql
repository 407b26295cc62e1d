SELECT msg_partition, msg_offset,
       (row_number() OVER (record ORDER BY updated_at DESC NULLS LAST, doc_id))::INT AS match_rank,
       doc_id, dbOfferGuid AS offer_guid, dbUserId AS user_id, count(*) OVER record AS candidates
FROM (SELECT DISTINCT * FROM topic_matches WHERE streamUserId > 0 AND streamUserId <> dbUserId)
WINDOW record AS (PARTITION BY msg_partition, msg_offset)
QUALIFY match_rank <= 3
