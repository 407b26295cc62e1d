SELECT topic, msg_partition, count(*) AS rows_read, count(*) FILTER (blank) AS rows_empty,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM (
    SELECT 'offer_topic' AS topic, msg_partition, msg_offset,
           coalesce(offerGuid, userId::VARCHAR, give, take) IS NULL AS blank
    FROM offer_rows
    UNION ALL
    SELECT 'match_topic', msg_partition, msg_offset, list_count([UNPACK(COLUMNS('^(stream|db)')::VARCHAR)]) = 0
    FROM match_rows
)
GROUP BY ALL
