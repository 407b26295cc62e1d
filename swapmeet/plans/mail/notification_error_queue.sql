SELECT msg_partition, msg_offset, side, recipient, attempts, attempted_at AS last_attempt_at, reply_code,
       CASE WHEN recipient IS NULL THEN 'no_recipient' WHEN refused THEN 'permanent' ELSE 'temporary' END AS reason
FROM tried_messages
WHERE successes = 0
