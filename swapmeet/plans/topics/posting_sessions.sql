WITH marked AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY userId ORDER BY ts) + INTERVAL 30 MINUTES, true) AS opens
    FROM offer_records WHERE userId > 0
)
SELECT userId AS user_id, session_start, max(ts) AS session_end, count(*) AS records,
       count(DISTINCT offerGuid) AS offers
FROM (SELECT *, max(ts) FILTER (opens) OVER (PARTITION BY userId ORDER BY ts) AS session_start FROM marked)
GROUP BY ALL
