SELECT (SELECT count(*) FROM offer_topic) AS topic_rows, (SELECT count(*) FROM offers) AS stored_rows,
       count(*) AS estimated_matches
FROM topic_matches
