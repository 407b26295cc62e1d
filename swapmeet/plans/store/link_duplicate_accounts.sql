WITH links AS (
    SELECT a.user_id AS a, b.user_id AS b
    FROM users a JOIN users b ON lower(trim(a.email, ' ')) = lower(trim(b.email, ' ')) AND contains(a.email, '@')
),
reachable(user_id, other) AS (
    SELECT user_id, user_id FROM users UNION SELECT user_id, b FROM reachable JOIN links ON a = other
)
SELECT doc_id, user_id, account_id,
       count(*) OVER account AS documents, count(DISTINCT user_id) OVER account AS user_ids
FROM users JOIN (SELECT user_id, min(other) AS account_id FROM reachable GROUP BY user_id) USING (user_id)
WINDOW account AS (PARTITION BY account_id)
QUALIFY documents > 1
