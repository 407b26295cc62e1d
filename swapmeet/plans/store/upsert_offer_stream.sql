SELECT offer_guid, user_id, give, take, ts AS updated_at, 'topic' AS origin FROM latest_edits
UNION ALL
SELECT offer_guid, user_id, give, take, updated_at, 'store'
FROM offers ANTI JOIN latest_edits USING (offer_guid)
WHERE offer_guid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY offer_guid ORDER BY updated_at DESC NULLS LAST, doc_id DESC) = 1
