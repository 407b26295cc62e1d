SELECT msg_partition, msg_offset, offerGuid, userId, give, take, CASE
    WHEN NOT readable THEN 'unreadable'
    WHEN offerGuid IS NULL THEN 'no_guid'
    WHEN userId IS NULL OR userId < 1 THEN 'bad_user'
    WHEN give IS NULL OR take IS NULL THEN 'no_text'
    WHEN NOT valid THEN 'bad_pattern'
    ELSE 'ok'
END AS verdict
FROM offer_records LEFT JOIN takes USING (take)
