SELECT * EXCLUDE (file_name, line_no, written_at), min(written_at) AS first_written_at,
       make_timestamp(epoch_us(min(written_at)))::DATE AS archive_day, count(*) AS copies
FROM archived
WHERE list_count([UNPACK(COLUMNS('^(stream|db)')::VARCHAR)]) > 0
GROUP BY ALL
