SELECT topic, msg_partition, lag(msg_offset) OVER log + 1 AS first_missing, msg_offset - 1 AS last_missing,
       msg_offset - 1 - lag(msg_offset) OVER log AS missing, lag(ts) OVER log AS ts_before, ts AS ts_after
FROM topic_records
WINDOW log AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
QUALIFY missing > 0
