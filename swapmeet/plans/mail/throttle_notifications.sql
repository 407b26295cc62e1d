WITH queue AS MATERIALIZED (
    SELECT msg_partition, msg_offset, side, mailbox, ts,
           row_number() OVER (PARTITION BY mailbox ORDER BY ts, msg_partition, msg_offset, side) AS turn
    FROM match_sides WHERE mailbox IS NOT NULL
),
decided AS (
    SELECT *, true AS released, ts AS last_release FROM queue WHERE turn = 1
    UNION ALL
    SELECT q.*, q.ts >= d.last_release + INTERVAL 1 HOUR AS due, CASE WHEN due THEN q.ts ELSE d.last_release END
    FROM decided d JOIN queue q ON q.mailbox = d.mailbox AND q.turn = d.turn + 1
)
SELECT * EXCLUDE (turn) FROM decided
