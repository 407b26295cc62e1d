WITH polls AS (
    SELECT unnest(['2024-02-10 00:00:00+00', '2024-02-20 00:00:00+00', '2024-03-01 00:00:00+00']::TIMESTAMPTZ[]) AS poll
)
SELECT offers.*, min(poll) AS fetched_at
FROM offers JOIN polls ON updated_at < poll
WHERE updated_at >= TIMESTAMPTZ '2024-02-01 00:00:00+00'
GROUP BY ALL
