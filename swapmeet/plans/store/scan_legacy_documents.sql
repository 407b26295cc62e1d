SELECT doc_id, doc_kind, user_id,
       CASE WHEN doc_kind = 'offer' THEN COLUMNS('^(offer_guid|give|take)$') END AS '\0',
       CASE WHEN doc_kind = 'user' THEN COLUMNS('^(email|fname|lname)$') END AS '\0'
FROM legacy
WHERE user_id > 0
