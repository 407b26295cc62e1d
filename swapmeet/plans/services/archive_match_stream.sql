SELECT * EXCLUDE (msg_partition, msg_offset, ts) FROM match_rows
