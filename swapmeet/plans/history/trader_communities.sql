WITH links AS (
    SELECT streamUserId AS a, dbUserId AS b FROM announcements UNION SELECT dbUserId, streamUserId FROM announcements
),
reachable(user_id, other) AS (
    SELECT a, a FROM links WHERE a > 0 UNION SELECT user_id, b FROM reachable JOIN links ON a = other AND b > 0
)
SELECT user_id, community_id, count(*) OVER community AS community_size,
       (sum(upwards) OVER community)::BIGINT AS community_links
FROM (SELECT user_id, min(other) AS community_id FROM reachable GROUP BY user_id)
JOIN (SELECT a AS user_id, count(*) FILTER (b > a) AS upwards FROM links GROUP BY a) USING (user_id)
WINDOW community AS (PARTITION BY community_id)
