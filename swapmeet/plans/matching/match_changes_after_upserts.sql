WITH states AS (
    SELECT 'lost' AS outcome, offer_guid, give, take FROM offers
    UNION ALL SELECT 'gained', offer_guid, give, take FROM offers ANTI JOIN latest_edits USING (offer_guid)
    UNION ALL SELECT 'gained', offer_guid, give, take FROM latest_edits
)
SELECT a.offer_guid AS guid_a, b.offer_guid AS guid_b, min(a.outcome) AS outcome
FROM states a
JOIN suiting_texts s USING (give, take)
JOIN states b ON b.give = s.other_give AND b.take = s.other_take AND a.outcome = b.outcome
WHERE a.offer_guid < b.offer_guid
GROUP BY ALL
HAVING count(DISTINCT a.outcome) = 1
