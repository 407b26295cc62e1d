WITH flagged AS (
    SELECT doc_id,
           coalesce(user_id < 1, true) AS bad_user,
           coalesce(user_id > 0, false) AND documents IS NULL AS unknown_user,
           coalesce(documents > 1, false) AS repeated_user,
           offer_guid IS NULL AS no_guid,
           count(offer_guid) OVER (PARTITION BY offer_guid) > 1 AS repeated_guid,
           give IS NULL OR take IS NULL AS no_text,
           coalesce(NOT valid, false) AS bad_pattern
    FROM stored_offers
    LEFT JOIN takes USING (take)
    LEFT JOIN (SELECT user_id, count(*) AS documents FROM users GROUP BY user_id) USING (user_id)
)
SELECT * FROM flagged
WHERE bad_user OR unknown_user OR repeated_user OR no_guid OR repeated_guid OR no_text OR bad_pattern
