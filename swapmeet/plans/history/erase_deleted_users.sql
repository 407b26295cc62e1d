WITH deleted AS (SELECT user_id FROM user_versions WHERE user_id > 0 EXCEPT SELECT user_id FROM changed_users)
SELECT file_name, line_no, COLUMNS('^(stream|db)(OfferGuid|UserId|Give|Take)$'),
       CASE WHEN s.user_id IS NULL THEN COLUMNS('^stream(Email|Fname|Lname)$') END AS '\0',
       CASE WHEN d.user_id IS NULL THEN COLUMNS('^db(Email|Fname|Lname)$') END AS '\0',
       (s.user_id IS NOT NULL)::INT + (d.user_id IS NOT NULL)::INT AS erased_sides
FROM archived LEFT JOIN deleted s ON s.user_id = streamUserId LEFT JOIN deleted d ON d.user_id = dbUserId
