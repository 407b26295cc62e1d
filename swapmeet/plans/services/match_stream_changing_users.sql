WITH phase_users AS (
    SELECT 1 AS phase, user_id, email, fname, lname FROM users
    UNION ALL
    SELECT 2, user_id, email, fname, lname
    FROM user_versions
    WHERE change_id IS NULL OR updated_at < TIMESTAMPTZ '2024-03-15 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY change_id DESC NULLS LAST) = 1
        AND op <> 'delete' AND user_id > 0
),
phase_matches AS (
    SELECT CASE WHEN ts < TIMESTAMPTZ '2024-03-15 00:00:00+00' THEN 1 ELSE 2 END AS phase,
           * EXCLUDE (msg_partition, msg_offset, ts, doc_id, updated_at)
    FROM topic_matches
)
SELECT m.*, s.email AS streamEmail, s.fname AS streamFname, s.lname AS streamLname,
       d.email AS dbEmail, d.fname AS dbFname, d.lname AS dbLname
FROM phase_matches m
LEFT JOIN phase_users s ON s.phase = m.phase AND s.user_id = streamUserId
LEFT JOIN phase_users d ON d.phase = m.phase AND d.user_id = dbUserId
