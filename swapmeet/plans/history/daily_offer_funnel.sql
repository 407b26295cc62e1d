WITH posts AS (
    SELECT offerGuid AS guid, make_timestamp(epoch_us(min(ts)))::DATE AS offer_day
    FROM offer_rows WHERE offerGuid IS NOT NULL GROUP BY offerGuid
),
told AS (SELECT own_guid FROM match_sides JOIN attempts USING (msg_partition, msg_offset, side) WHERE sent)
SELECT offer_day, count(*) AS posted, count(*) FILTER (guid IN (SELECT own_guid FROM match_sides)) AS matched,
       count(*) FILTER (guid IN (SELECT own_guid FROM told)) AS notified,
       count(*) FILTER (guid IN (SELECT own_guid FROM told)) / count(*) AS notified_share
FROM posts
GROUP BY offer_day
