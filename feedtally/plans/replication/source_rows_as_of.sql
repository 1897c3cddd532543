WITH logged AS (
    SELECT *, least(committed_at, arrived_at) < TIMESTAMP '2024-03-18' AS early
    FROM feed_events WHERE schema_name IS NOT NULL AND lsn IS NOT NULL
    QUALIFY early OR committed_at IS NULL AND lsn <= max(lsn) FILTER (early) OVER (PARTITION BY db_name)
), truncates AS (
    SELECT db_name, schema_name, table_name, max(lsn) AS truncated_at FROM logged WHERE op = 't' GROUP BY ALL
), versions AS (
    SELECT * EXCLUDE (truncated_at) FROM (
        SELECT db_name, schema_name, table_name, row_key, message_id, lsn, NULL::BIGINT AS dump_id,
            coalesce(new_row::VARCHAR, '{}') AS data, coalesce(old_row::VARCHAR, '{}') AS old, op
        FROM logged WHERE op <> 't'
        UNION ALL
        SELECT db_name, schema_name, table_name, row_key, NULL, NULL, dump_id, row_json, '{}', 'c' FROM table_dump
    ) LEFT JOIN truncates USING (db_name, schema_name, table_name)
    WHERE truncated_at IS NULL OR lsn >= truncated_at
), keyless AS (
    -- Rows without a key are compared by their sorted members.
    SELECT *,
        list_sort(list_zip(json_keys(data), json_extract(data, '$.*')::VARCHAR[]))::VARCHAR AS content,
        list_sort(list_zip(json_keys(old), json_extract(old, '$.*')::VARCHAR[]))::VARCHAR AS old_content
    FROM versions WHERE row_key IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY db_name, schema_name, table_name, op, lsn, dump_id, content ORDER BY message_id DESC
    ) = 1
), removals AS (
    SELECT db_name, schema_name, table_name, old_content AS content, count(*) AS removed
    FROM keyless WHERE op IN ('u', 'd') GROUP BY ALL
)
SELECT * EXCLUDE (old, op) FROM versions WHERE row_key IS NOT NULL
QUALIFY op <> 'd' AND row_number() OVER (
    PARTITION BY db_name, schema_name, table_name, row_key ORDER BY lsn DESC NULLS LAST, message_id DESC, dump_id DESC
) = 1
UNION ALL
SELECT * EXCLUDE (old, op, content, old_content, removed)
FROM keyless LEFT JOIN removals USING (db_name, schema_name, table_name, content) WHERE op <> 'd'
WINDOW w AS (PARTITION BY db_name, schema_name, table_name, content ORDER BY op = 'r', lsn NULLS FIRST, dump_id, op)
QUALIFY row_number() OVER w > coalesce(removed, 0) AND (op <> 'r' OR row_number() OVER w = 1)
