SELECT doc_id, user_id,
       first(doc_id) OVER (same ORDER BY updated_at DESC NULLS LAST, doc_id DESC) AS kept_doc_id,
       count(*) OVER same AS copies
FROM offers
WHERE give IS NOT NULL AND take IS NOT NULL
WINDOW same AS (PARTITION BY user_id, take, trim(regexp_replace(lower(give), '[\s\v]+', ' ', 'g'), ' '))
QUALIFY doc_id <> kept_doc_id
