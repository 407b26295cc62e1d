WITH lines AS (
    SELECT *, streamOfferGuid IS NOT NULL AND dbOfferGuid IS NOT NULL AS whole,
           unnest([strftime(utc, '%Y-%m-%d'), strftime(utc, '%Y-%m'), strftime(utc, '%Y'), 'all']) AS period
    FROM (SELECT *, make_timestamp(epoch_us(written_at)) AS utc FROM archived)
)
SELECT period, count(*) AS line_count, count(*) FILTER (whole) AS matches,
       count(DISTINCT (streamOfferGuid, dbOfferGuid)) FILTER (whole) AS offer_pairs,
       list_unique(flatten(list([id FOR id IN [streamUserId, dbUserId] IF id > 0 AND whole])))::BIGINT AS traders,
       count(*) FILTER (whole AND (streamEmail IS NULL OR dbEmail IS NULL)) AS missing_email
FROM lines
GROUP BY period
