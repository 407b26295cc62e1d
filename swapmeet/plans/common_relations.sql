-- Relations that the jobs' SQL definitions share. The dialect is DuckDB's.
WITH RECURSIVE
json_texts AS (
    SELECT 'offer_topic' AS source, try(decode(payload)) AS text FROM offer_topic
    UNION SELECT 'match_topic', try(decode(payload)) FROM match_topic
    UNION SELECT 'match_topic', line_text FROM archive_lines
    UNION SELECT 'legacy_docs', doc_json FROM legacy_docs
),
-- The members of every text that is a JSON object. Of a repeated name the last counts.
json_objects AS (
    SELECT source, text,
           map_from_entries([(name, members[list_position(names, name)]) FOR name IN list_distinct(names)]) AS fields
    FROM (
        SELECT source, text, list_reverse(json_keys(text)) AS names, list_reverse(json_extract(text, '$.*')) AS members
        FROM json_texts
        WHERE try(json_type(text)) = 'OBJECT'
    )
),
offer_messages AS (
    SELECT text,
           fields['offerGuid'] ->> '$' AS offerGuid,
           try_cast(regexp_extract(fields['userId']::VARCHAR, '^-?[0-9]+$') AS BIGINT) AS userId,
           fields['give'] ->> '$' AS give,
           fields['take'] ->> '$' AS take
    FROM json_objects WHERE source = 'offer_topic'
),
match_messages AS (
    SELECT text,
           fields['streamOfferGuid'] ->> '$' AS streamOfferGuid,
           try_cast(regexp_extract(fields['streamUserId']::VARCHAR, '^-?[0-9]+$') AS BIGINT) AS streamUserId,
           fields['streamGive'] ->> '$' AS streamGive,
           fields['streamTake'] ->> '$' AS streamTake,
           fields['dbOfferGuid'] ->> '$' AS dbOfferGuid,
           try_cast(regexp_extract(fields['dbUserId']::VARCHAR, '^-?[0-9]+$') AS BIGINT) AS dbUserId,
           fields['dbGive'] ->> '$' AS dbGive,
           fields['dbTake'] ->> '$' AS dbTake,
           fields['streamEmail'] ->> '$' AS streamEmail,
           fields['streamFname'] ->> '$' AS streamFname,
           fields['streamLname'] ->> '$' AS streamLname,
           fields['dbEmail'] ->> '$' AS dbEmail,
           fields['dbFname'] ->> '$' AS dbFname,
           fields['dbLname'] ->> '$' AS dbLname
    FROM json_objects WHERE source = 'match_topic'
),
legacy AS (
    SELECT doc_id, doc_kind,
           fields['offerGuid'] ->> '$' AS offerGuid,
           fields['offer_guid'] ->> '$' AS offer_guid,
           try_cast(regexp_extract(fields['userId']::VARCHAR, '^-?[0-9]+$') AS BIGINT) AS userId,
           try_cast(regexp_extract(fields['user_id']::VARCHAR, '^-?[0-9]+$') AS BIGINT) AS user_id,
           fields['give'] ->> '$' AS give,
           fields['take'] ->> '$' AS take,
           fields['email'] ->> '$' AS email,
           fields['fname'] ->> '$' AS fname,
           fields['lname'] ->> '$' AS lname
    FROM legacy_docs LEFT JOIN json_objects ON source = 'legacy_docs' AND text = doc_json
),
offer_rows AS (
    SELECT msg_partition, msg_offset, ts, m.* EXCLUDE (text), text IS NOT NULL AS readable
    FROM offer_topic LEFT JOIN offer_messages m ON encode(text) = payload
),
match_rows AS (
    SELECT msg_partition, msg_offset, ts, m.* EXCLUDE (text)
    FROM match_topic LEFT JOIN match_messages m ON encode(text) = payload
),
archived AS (
    SELECT file_name, line_no, written_at, m.* EXCLUDE (text)
    FROM archive_lines LEFT JOIN match_messages m ON text = line_text
),
offer_records AS (SELECT DISTINCT * FROM offer_rows),
match_records AS (SELECT DISTINCT * FROM match_rows),
topic_records AS (
    SELECT 'offer_topic' AS topic, msg_partition, msg_offset, ts, payload FROM offer_topic
    UNION SELECT 'match_topic', msg_partition, msg_offset, ts, payload FROM match_topic
),
announcements AS (
    SELECT * EXCLUDE (msg_partition, msg_offset) FROM match_records
    UNION ALL SELECT * EXCLUDE (file_name, line_no) FROM archived
),
match_sides AS (
    SELECT *, nullif(lower(trim(recipient, ' ')), '') AS mailbox
    FROM (
        SELECT msg_partition, msg_offset, ts, 'stream' AS side, streamUserId AS user_id, streamEmail AS recipient,
               streamOfferGuid AS own_guid, dbOfferGuid AS partner_guid, dbGive AS partner_give
        FROM match_records
        UNION ALL
        SELECT msg_partition, msg_offset, ts, 'db', dbUserId, dbEmail, dbOfferGuid, streamOfferGuid, streamGive
        FROM match_records
    )
),
offers AS (SELECT * FROM stored_offers WHERE user_id > 0),
users AS (SELECT * FROM stored_users WHERE user_id > 0),
user_versions AS (
    SELECT doc_id, user_id, email, fname, lname, updated_at, NULL::BIGINT AS change_id, 'stored' AS op FROM stored_users
    UNION SELECT doc_id, user_id, email, fname, lname, changed_at, change_id, op FROM user_changes
),
changed_users AS (
    SELECT * FROM user_versions
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY change_id DESC NULLS LAST) = 1 AND op <> 'delete'
),
latest_edits AS (
    SELECT offerGuid AS offer_guid, userId AS user_id, give, take, ts
    FROM offer_records
    WHERE offerGuid IS NOT NULL AND userId > 0
    QUALIFY row_number() OVER (PARTITION BY offerGuid ORDER BY ts DESC, msg_partition DESC, msg_offset DESC) = 1
),
attempts AS (
    SELECT DISTINCT *, NOT sent AND coalesce(reply_code BETWEEN 500 AND 599, false) AS refused FROM mail_attempts
),
-- The last attempt at each message, with counts over all of its attempts.
tried_messages AS (
    SELECT *, count(*) OVER message AS attempts, count(*) FILTER (sent) OVER message AS successes,
           min(attempted_at) FILTER (sent) OVER message AS first_sent_at
    FROM attempts
    WINDOW message AS (PARTITION BY msg_partition, msg_offset, side)
    QUALIFY row_number() OVER (message ORDER BY attempted_at DESC, attempt_id DESC) = 1
),
-- Every take is tried on every give. DuckDB compiles a pattern anew for each pair, so a take that has
-- a word in each of its alternatives skips the gives that contain none of those words.
takes AS (
    SELECT take,
           -- Unlike DuckDB, Java also refuses a brace that starts no repeat count.
           try(regexp_matches('', take)) IS NOT NULL AND NOT contains(
               regexp_replace(take, '\\[pPx]\{|\\.|\[[^]]*\]|\{\d+,?\d*\}', '', 'g'), '{'
           ) AS valid,
           [regexp_extract(part, '\pL{3,}') FOR part IN string_split(lower(wording), '|')] AS words
    FROM (
        SELECT take, regexp_replace(take, '\\.|\[[^]]*\]|\([^()]*\)[?*{]|[^|][?*{]', ' ', 'g') AS wording
        FROM (
            SELECT take FROM stored_offers
            UNION SELECT take FROM offer_messages
            UNION SELECT unnest([streamTake, dbTake]) FROM match_messages
        )
        WHERE take IS NOT NULL
    )
),
gives AS (
    SELECT give, lower(give) AS lowered
    FROM (SELECT give FROM offers UNION SELECT give FROM offer_messages)
    WHERE give IS NOT NULL
),
accepted AS MATERIALIZED (
    SELECT take, give
    FROM (SELECT take, unnest(words) AS word FROM takes WHERE valid) JOIN gives ON contains(lowered, word)
    GROUP BY take, give
    HAVING bool_and(try(regexp_matches(give, take)))
),
suiting_texts AS MATERIALIZED (
    SELECT DISTINCT a.give, a.take, b.give AS other_give, b.take AS other_take
    FROM (SELECT give, take FROM offers UNION SELECT give, take FROM offer_messages) a
    JOIN accepted wanted ON wanted.give = a.give
    JOIN (SELECT give, take FROM offers UNION SELECT give, take FROM offer_messages) b ON b.take = wanted.take
    JOIN accepted back ON back.take = a.take AND back.give = b.give
),
-- One row per row of the offer topic and stored offer that suits it.
topic_matches AS (
    SELECT msg_partition, msg_offset, ts, doc_id, updated_at,
           r.offerGuid AS streamOfferGuid, r.userId AS streamUserId, r.give AS streamGive, r.take AS streamTake,
           o.offer_guid AS dbOfferGuid, o.user_id AS dbUserId, o.give AS dbGive, o.take AS dbTake
    FROM offer_rows r
    JOIN suiting_texts s USING (give, take)
    JOIN offers o ON o.give = s.other_give AND o.take = s.other_take
),
plain_matches AS (SELECT * EXCLUDE (msg_partition, msg_offset, ts, doc_id, updated_at) FROM topic_matches),
enriched_matches AS (
    SELECT m.*, s.email AS streamEmail, s.fname AS streamFname, s.lname AS streamLname,
           d.email AS dbEmail, d.fname AS dbFname, d.lname AS dbLname
    FROM plain_matches m LEFT JOIN users s ON s.user_id = streamUserId LEFT JOIN users d ON d.user_id = dbUserId
),
-- One row per stored offer and stored offer whose give it would take.
arrows AS MATERIALIZED (
    SELECT t.doc_id AS taker, g.doc_id AS giver, t.user_id AS taking_user, g.user_id AS giving_user
    FROM offers t JOIN accepted a USING (take) JOIN offers g ON g.give = a.give
)
