SELECT source, doc_id, user_id, offer_guid, give, take, email, fname, lname
FROM (
    (SELECT 'stored_offers' AS source, * FROM offers ORDER BY doc_id LIMIT 20)
    UNION ALL BY NAME
    (SELECT 'stored_users' AS source, * FROM users ORDER BY doc_id LIMIT 20)
)
