WITH tidied AS (
    SELECT give, lowered, trim(regexp_replace(give, '[\s\v]+', ' ', 'g'), ' ') AS tidy FROM gives
),
lenient AS MATERIALIZED (
    SELECT take, give
    FROM (SELECT take, unnest(words) AS word FROM takes WHERE valid) JOIN tidied ON contains(lowered, word)
    GROUP BY take, give
    HAVING bool_and(try(regexp_matches(tidy, '(?i)' || take)))
),
one_way AS MATERIALIZED (
    SELECT msg_partition, msg_offset, doc_id, offerGuid, offer_guid, r.take, o.give
    FROM offer_records r JOIN lenient wanted USING (give) JOIN offers o ON o.take = wanted.take
)
SELECT msg_partition, msg_offset, doc_id, streamOfferGuid, dbOfferGuid, bool_or(strictly) AS strict
FROM (
    SELECT msg_partition, msg_offset, doc_id, streamOfferGuid, dbOfferGuid, true AS strictly FROM topic_matches
    UNION ALL
    SELECT msg_partition, msg_offset, doc_id, offerGuid, offer_guid, false FROM one_way JOIN lenient USING (take, give)
)
GROUP BY ALL
