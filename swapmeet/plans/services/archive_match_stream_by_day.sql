SELECT year(utc)::INT AS year, month(utc)::INT AS month, day(utc)::INT AS day,
       * EXCLUDE (msg_partition, msg_offset, ts, utc)
FROM (SELECT *, make_timestamp(epoch_us(ts)) AS utc FROM match_rows)
