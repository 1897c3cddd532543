WITH logged AS (SELECT * FROM feed_events WHERE schema_name IS NOT NULL AND lsn IS NOT NULL),
kept AS (
    SELECT db_name, schema_name, table_name, row_key, lsn, max(message_id) AS message_id, max_by(op, message_id) AS op
    FROM logged WHERE logged.op <> 't' AND row_key IS NOT NULL GROUP BY ALL
), ordered AS (
    SELECT *, lead(op) OVER w AS next_op, lead(lsn) OVER w AS next_lsn, (
        SELECT min(t.lsn) FROM logged t WHERE t.op = 't' AND t.db_name = k.db_name AND t.schema_name = k.schema_name
            AND t.table_name = k.table_name AND t.lsn > k.lsn
    ) AS truncate_lsn
    FROM kept k WINDOW w AS (PARTITION BY db_name, schema_name, table_name, row_key ORDER BY lsn)
)
SELECT message_id, db_name, schema_name, table_name, row_key,
    row_number() OVER (PARTITION BY db_name, schema_name, table_name, row_key ORDER BY lsn) AS version,
    lsn AS valid_from_lsn, least(next_lsn, truncate_lsn) AS valid_to_lsn,
    CASE WHEN valid_to_lsn = truncate_lsn THEN 'truncate' WHEN next_op = 'd' THEN 'delete'
        WHEN next_op IS NOT NULL THEN 'new_version'
    END AS ended_by
FROM ordered WHERE op <> 'd'
