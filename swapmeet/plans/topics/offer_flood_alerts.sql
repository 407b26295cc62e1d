SELECT userId AS user_id,
       time_bucket(INTERVAL 5 MINUTES, make_timestamp(epoch_us(ts))) - to_minutes(back) AS window_start,
       count(*) AS records, count(DISTINCT take) AS takes
FROM (SELECT *, unnest([0, 5]) AS back FROM offer_records WHERE userId > 0)
GROUP BY ALL
HAVING count(*) >= 10
