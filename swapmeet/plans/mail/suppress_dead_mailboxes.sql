SELECT mailbox, count(*) AS refusals, min(attempted_at) AS refused_since, last_sent_at
FROM (
    SELECT *, max(attempted_at) FILTER (sent) OVER (PARTITION BY mailbox) AS last_sent_at
    FROM (SELECT *, lower(trim(recipient, ' ')) AS mailbox FROM attempts)
)
WHERE mailbox <> '' AND refused AND (last_sent_at IS NULL OR attempted_at > last_sent_at)
GROUP BY ALL
HAVING count(*) >= 2
