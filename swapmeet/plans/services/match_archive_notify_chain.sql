SELECT recipient, count(*) AS archived_sides, count(recipient) AS queued, count(*) - count(recipient) AS rejected
FROM (SELECT unnest([streamEmail, dbEmail]) AS recipient FROM enriched_matches)
GROUP BY recipient
