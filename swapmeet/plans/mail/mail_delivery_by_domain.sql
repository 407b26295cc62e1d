SELECT make_timestamp(epoch_us(attempted_at))::DATE AS attempt_day,
       coalesce(lower(trim(regexp_extract(recipient, '@([^@]*)$', 1), ' ')), '') AS mail_domain,
       count(*) AS attempts, count(*) FILTER (sent) AS accepted, count(*) FILTER (a.refused) AS refused,
       count(*) FILTER (NOT sent AND NOT a.refused) AS deferred, count(*) FILTER (NOT sent) / count(*) AS failure_rate
FROM attempts a
GROUP BY ALL
