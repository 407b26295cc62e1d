WITH messages AS (
    SELECT *, make_timestamp(epoch_us(ts))::DATE AS digest_day FROM match_sides WHERE mailbox IS NOT NULL
),
favourites AS (
    SELECT mailbox, digest_day, list(partner_give ORDER BY times DESC, partner_give)[:5] AS gives
    FROM (SELECT mailbox, digest_day, partner_give, count(*) AS times FROM messages GROUP BY ALL)
    WHERE partner_give IS NOT NULL
    GROUP BY ALL
)
SELECT mailbox, digest_day, count(*) AS messages, count(DISTINCT own_guid) AS own_offers,
       count(DISTINCT partner_guid) AS partner_offers, coalesce(gives, []) AS top_gives
FROM messages LEFT JOIN favourites USING (mailbox, digest_day)
GROUP BY ALL
