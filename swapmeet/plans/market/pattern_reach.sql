SELECT take, offers_using, valid, count(DISTINCT o.give) AS gives_accepted, count(o.give) AS offers_accepted,
       count(o.give) / greatest((SELECT count(give) FROM offers), 1) AS reach
FROM (SELECT take, count(*) AS offers_using FROM offers GROUP BY take)
JOIN takes USING (take)
LEFT JOIN accepted a USING (take)
LEFT JOIN (SELECT give FROM offers) o ON o.give = a.give
GROUP BY take, offers_using, valid
