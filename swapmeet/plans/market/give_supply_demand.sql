SELECT give, supply, suppliers, coalesce(takers, 0) AS demand, coalesce(takers, 0) / supply AS demand_per_offer
FROM (SELECT give, count(*) AS supply, count(DISTINCT user_id) AS suppliers FROM offers GROUP BY give)
LEFT JOIN (SELECT a.give, count(*) AS takers FROM accepted a JOIN offers USING (take) GROUP BY a.give) USING (give)
WHERE give IS NOT NULL
