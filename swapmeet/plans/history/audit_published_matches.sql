SELECT msg_partition, msg_offset,
       coalesce(try(regexp_matches(dbGive, streamTake)), false) AS stream_satisfied,
       coalesce(try(regexp_matches(streamGive, dbTake)), false) AS db_satisfied,
       CASE
           WHEN streamGive IS NULL OR streamTake IS NULL OR dbGive IS NULL OR dbTake IS NULL THEN 'incomplete'
           WHEN NOT (s.valid AND d.valid) THEN 'bad_pattern'
           WHEN NOT (stream_satisfied AND db_satisfied) THEN 'not_mutual'
           WHEN streamUserId = dbUserId THEN 'own_offer'
           ELSE 'ok'
       END AS verdict
FROM match_records LEFT JOIN takes s ON s.take = streamTake LEFT JOIN takes d ON d.take = dbTake
