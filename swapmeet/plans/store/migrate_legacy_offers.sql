WITH documents AS (
    SELECT doc_id, coalesce(offerGuid, offer_guid) AS offer_guid, coalesce(userId, user_id) AS user_id, give, take
    FROM legacy WHERE doc_kind = 'offer'
)
SELECT *, CASE
    WHEN offer_guid IS NULL OR user_id IS NULL OR user_id < 1 THEN 'rejected'
    WHEN offer_guid IN (SELECT offer_guid FROM stored_offers) THEN 'present'
    WHEN doc_id < max(doc_id) FILTER (user_id > 0) OVER (PARTITION BY offer_guid) THEN 'superseded'
    ELSE 'inserted'
END AS outcome
FROM documents
