SELECT ts AS "timestamp", event_id AS value, try(event_id + 1) AS result FROM events
