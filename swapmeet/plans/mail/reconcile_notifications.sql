SELECT msg_partition, msg_offset, side, coalesce(t.attempts, 0) AS attempts, coalesce(t.successes, 0) AS successes,
       first_sent_at, CASE
           WHEN owed.ts IS NULL THEN 'unexplained'
           WHEN t.attempts IS NULL THEN 'never_tried'
           WHEN t.successes = 0 THEN 'failed'
           WHEN t.successes = 1 THEN 'delivered'
           ELSE 'delivered_repeatedly'
       END AS status
FROM match_sides owed FULL JOIN tried_messages t USING (msg_partition, msg_offset, side)
