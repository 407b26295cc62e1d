WITH printed AS (
    SELECT streamOfferGuid, dbOfferGuid, streamEmail, dbEmail, coalesce(COLUMNS('.*(name|Give|Take)'), 'null') AS '\0'
    FROM match_rows
)
SELECT streamOfferGuid, dbOfferGuid, 'stream' AS side, streamEmail AS recipient, 'New match' AS subject,
       printf(
           'Hello %s %s, the offer you just proposed was matched with %s %s ! you proposed %s for %s. Your match propose %s for %s',
           streamFname, streamLname, dbFname, dbLname, streamGive, streamTake, dbGive, dbTake
       ) AS body
FROM printed WHERE streamEmail IS NOT NULL
UNION ALL
SELECT streamOfferGuid, dbOfferGuid, 'db', dbEmail, 'New match',
       printf(
           'Hello %s %s,  %s %s matched an offer that matches your offer ! you proposed %s for %s. Your match propose %s for %s',
           dbFname, dbLname, streamFname, streamLname, dbGive, dbTake, streamGive, streamTake
       )
FROM printed WHERE dbEmail IS NOT NULL
