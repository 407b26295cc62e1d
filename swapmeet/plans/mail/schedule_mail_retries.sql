SELECT msg_partition, msg_offset, side, recipient, attempts,
       attempted_at + to_minutes([10, 20, 40, 80][attempts]) AS retry_at, streamOfferGuid, dbOfferGuid
FROM tried_messages JOIN match_records USING (msg_partition, msg_offset)
WHERE successes = 0 AND attempts < 5 AND contains(recipient, '@') AND NOT refused
