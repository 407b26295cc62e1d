SELECT o.msg_partition, o.msg_offset, offerGuid AS offer_guid, count(m.ts) AS answers,
       min(epoch_us(m.ts) - epoch_us(o.ts)) // 1000 AS latency_ms
FROM offer_records o
LEFT JOIN match_records m ON streamOfferGuid = offerGuid AND m.ts BETWEEN o.ts AND o.ts + INTERVAL 1 HOUR
WHERE offerGuid IS NOT NULL
GROUP BY ALL
