WITH logged AS (SELECT * FROM feed_events WHERE schema_name IS NOT NULL AND lsn IS NOT NULL),
versions AS (
    SELECT db_name, schema_name, table_name, row_key, message_id, lsn, NULL::BIGINT AS dump_id,
        coalesce(new_row::VARCHAR, '{}') AS data, op
    FROM logged WHERE op <> 't'
    UNION ALL
    SELECT db_name, schema_name, table_name, row_key, NULL, NULL, dump_id, row_json, 'r' FROM table_dump
), newest AS (
    SELECT * FROM versions WHERE row_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY db_name, schema_name, table_name, row_key
        ORDER BY lsn DESC NULLS LAST, message_id DESC, dump_id DESC
    ) = 1
)
SELECT * EXCLUDE (op) FROM newest n
WHERE op <> 'd' AND NOT EXISTS (
    FROM logged t WHERE t.op = 't' AND t.db_name = n.db_name AND t.schema_name = n.schema_name
        AND t.table_name = n.table_name AND (t.lsn > n.lsn) IS NOT FALSE
)
