WITH sides AS (SELECT * FROM match_sides WHERE user_id > 0 AND recipient IS NOT NULL),
documents_then AS (
    SELECT s.user_id, s.ts, v.doc_id, v.email
    FROM (SELECT DISTINCT user_id, ts, doc_id FROM sides JOIN user_versions USING (user_id)) s
    JOIN user_versions v ON v.doc_id = s.doc_id AND (v.change_id IS NULL OR v.updated_at <= s.ts)
    QUALIFY row_number() OVER (PARTITION BY s.user_id, s.ts, v.doc_id ORDER BY v.change_id DESC NULLS LAST) = 1
        AND v.op <> 'delete' AND v.user_id = s.user_id
)
SELECT msg_partition, msg_offset, side, user_id, recipient AS announced_email,
       count(doc_id) > 0 AS user_known, first(email ORDER BY doc_id DESC) AS stored_email
FROM sides LEFT JOIN documents_then USING (user_id, ts)
GROUP BY ALL
HAVING count(*) FILTER (email = recipient) = 0
