SELECT db_name, date_trunc('hour', committed_at) AS hour_start,
    count(DISTINCT (schema_name, table_name, commit_ms, lsn, row_key, if(lsn IS NULL, message_id, 0))) AS insert_count
FROM feed_events WHERE op = 'c' AND schema_name IS NOT NULL AND committed_at IS NOT NULL GROUP BY ALL
