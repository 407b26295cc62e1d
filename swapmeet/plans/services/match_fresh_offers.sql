SELECT a.msg_partition AS a_partition, a.msg_offset AS a_offset, b.msg_partition AS b_partition,
       b.msg_offset AS b_offset, a.offerGuid AS a_guid, b.offerGuid AS b_guid,
       (epoch_us(b.ts) - epoch_us(a.ts)) // 1000 AS gap_ms
FROM offer_records a
JOIN suiting_texts s USING (give, take)
JOIN offer_records b ON b.give = s.other_give AND b.take = s.other_take
WHERE a.userId > 0 AND b.userId > 0 AND a.userId <> b.userId
  AND (a.ts, a.msg_partition, a.msg_offset) < (b.ts, b.msg_partition, b.msg_offset)
  AND b.ts <= a.ts + INTERVAL 24 HOURS
