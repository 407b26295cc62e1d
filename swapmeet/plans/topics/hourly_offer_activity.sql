SELECT date_trunc('hour', make_timestamp(epoch_us(ts))) AS hour_start, count(*) AS records,
       count(*) FILTER (offerGuid IS NULL OR userId IS NULL OR give IS NULL OR take IS NULL) AS incomplete,
       count(DISTINCT offerGuid) AS offers, count(DISTINCT userId) FILTER (userId > 0) AS traders
FROM offer_records
GROUP BY ALL
