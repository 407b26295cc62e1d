SELECT user_id, count(*) FILTER (user_id = streamUserId) AS as_stream, count(*) FILTER (user_id = dbUserId) AS as_db,
       count(*) FILTER (streamUserId = dbUserId) AS own_matches, count(*) AS matches,
       count(DISTINCT partner) FILTER (partner > 0 AND partner <> user_id) AS partners,
       min(ts) AS first_match, max(ts) AS last_match
FROM (
    SELECT *, CASE WHEN user_id = streamUserId THEN dbUserId ELSE streamUserId END AS partner
    FROM (SELECT *, unnest(list_distinct([streamUserId, dbUserId])) AS user_id FROM announcements)
)
WHERE user_id > 0
GROUP BY user_id
