WITH members AS (
    SELECT topic, ts, unnest(map_keys(fields)) AS field_name, lower(json_type(unnest(map_values(fields)))) AS kind
    FROM topic_records JOIN json_objects ON source = topic AND encode(text) = payload
)
SELECT topic, field_name,
       CASE WHEN kind = 'varchar' THEN 'string' WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number'
            ELSE coalesce(kind, 'null') END AS json_type,
       count(*) AS records, min(ts) AS first_ts, max(ts) AS last_ts,
       CASE topic
           WHEN 'offer_topic' THEN field_name IN ('offerGuid', 'userId', 'give', 'take')
           ELSE regexp_full_match(field_name, '(stream|db)(OfferGuid|UserId|Give|Take|Email|Fname|Lname)')
       END AS declared
FROM members
GROUP BY ALL
