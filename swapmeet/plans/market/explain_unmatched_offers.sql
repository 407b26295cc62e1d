WITH interest AS (SELECT taker, giver FROM arrows WHERE taking_user <> giving_user)
SELECT doc_id, user_id, coalesce(givers, 0) AS supply, coalesce(takers, 0) AS demand, CASE
    WHEN give IS NULL OR valid IS NOT true THEN 'unusable'
    WHEN givers IS NULL THEN 'no_supply'
    WHEN takers IS NULL THEN 'no_demand'
    ELSE 'not_mutual'
END AS reason
FROM offers
LEFT JOIN takes USING (take)
LEFT JOIN (SELECT taker AS doc_id, count(*) AS givers FROM interest GROUP BY taker) USING (doc_id)
LEFT JOIN (SELECT giver AS doc_id, count(*) AS takers FROM interest GROUP BY giver) USING (doc_id)
WHERE doc_id NOT IN (SELECT taker FROM (FROM interest INTERSECT SELECT giver, taker FROM interest))
