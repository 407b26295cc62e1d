SELECT * EXCLUDE (change_id, op), change_id IS NOT NULL AS changed FROM changed_users
