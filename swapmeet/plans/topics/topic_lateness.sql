SELECT topic, msg_partition, count(*) AS records, count(*) FILTER (micros > 0) AS late_records,
       count(*) FILTER (micros > 3600e6) AS over_hour, count(*) FILTER (micros > 86400e6) AS over_day,
       max(micros) // 1000 AS max_lateness_ms
FROM (
    SELECT *, epoch_us(max(ts) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset)) - epoch_us(ts) AS micros
    FROM topic_records
)
GROUP BY ALL
