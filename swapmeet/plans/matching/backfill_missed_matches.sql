WITH announced AS (
    SELECT streamOfferGuid, dbOfferGuid FROM announcements UNION SELECT dbOfferGuid, streamOfferGuid FROM announcements
), missed AS (
    SELECT * FROM topic_matches ANTI JOIN announced USING (streamOfferGuid, dbOfferGuid)
    WHERE streamOfferGuid IS NOT NULL AND dbOfferGuid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY streamOfferGuid, dbOfferGuid ORDER BY ts, msg_partition, msg_offset, doc_id DESC
    ) = 1
), contacts AS (
    SELECT * FROM users QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY doc_id DESC) = 1
)
SELECT streamOfferGuid, streamUserId, streamGive, streamTake, dbOfferGuid, dbUserId, dbGive, dbTake,
       s.email AS streamEmail, s.fname AS streamFname, s.lname AS streamLname,
       d.email AS dbEmail, d.fname AS dbFname, d.lname AS dbLname, ts AS first_ts
FROM missed LEFT JOIN contacts s ON s.user_id = streamUserId LEFT JOIN contacts d ON d.user_id = dbUserId
