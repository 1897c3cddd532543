WITH logged AS (SELECT * FROM feed_events WHERE schema_name IS NOT NULL AND lsn IS NOT NULL),
kept AS (
    SELECT db_name, schema_name, table_name, row_key, lsn, op, min(message_id) AS message_id
    FROM logged WHERE op <> 't' AND row_key IS NOT NULL GROUP BY ALL
), ordered AS (
    SELECT *, lag(op) OVER w AS previous_op, lag(lsn) OVER w AS previous_lsn FROM kept
    WINDOW w AS (PARTITION BY db_name, schema_name, table_name, row_key ORDER BY lsn, message_id)
), judged AS (
    SELECT *,
        coalesce(previous_op <> 'd', EXISTS (
            FROM table_dump d WHERE d.db_name = o.db_name AND d.schema_name = o.schema_name
                AND d.table_name = o.table_name AND d.row_key = o.row_key
        )) AND NOT EXISTS (
            FROM logged t WHERE t.op = 't' AND t.db_name = o.db_name AND t.schema_name = o.schema_name
                AND t.table_name = o.table_name AND t.lsn < o.lsn AND (t.lsn > o.previous_lsn) IS NOT FALSE
        ) AS is_live
    FROM ordered o
)
SELECT message_id, db_name, schema_name, table_name, row_key, lsn,
    CASE op WHEN 'c' THEN 'insert_on_live_row' WHEN 'u' THEN 'update_on_missing_row' ELSE 'delete_on_missing_row'
    END AS problem
FROM judged WHERE op <> 'r' AND is_live = (op = 'c')
