WITH logged AS (SELECT * FROM feed_events WHERE schema_name IS NOT NULL AND lsn IS NOT NULL),
steps AS (
    SELECT *,
        op <> 'd' AND NOT EXISTS (
            FROM logged t WHERE t.op = 't' AND t.db_name = e.db_name AND t.schema_name = e.schema_name
                AND t.table_name = e.table_name AND (t.arrived_at, t.lsn) > (e.arrived_at, e.lsn)
        ) AS held,
        op <> 'd' AND NOT EXISTS (
            FROM logged t WHERE t.op = 't' AND t.db_name = e.db_name AND t.schema_name = e.schema_name
                AND t.table_name = e.table_name AND t.lsn > e.lsn
        ) AS lasting
    FROM logged e WHERE op <> 't' AND row_key IS NOT NULL
)
SELECT db_name, schema_name, table_name, row_key, message_id, arrived_at, lsn, max(lsn) OVER w AS newest_lsn,
    CASE WHEN held <> first(lasting) OVER (w ORDER BY lsn DESC, message_id DESC) THEN if(held, 'resurrected', 'missing')
        WHEN held AND lsn < newest_lsn THEN 'outdated'
    END AS problem
FROM steps WINDOW w AS (PARTITION BY db_name, schema_name, table_name, row_key)
QUALIFY row_number() OVER (w ORDER BY arrived_at DESC, lsn DESC, message_id DESC) = 1 AND problem IS NOT NULL
