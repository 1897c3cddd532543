SELECT db_name, schema_name, table_name, date_trunc('hour', arrived_at) AS hour_start,
    count(*) FILTER (op = 'r') AS read_count, count(*) FILTER (op = 'c') AS insert_count,
    count(*) FILTER (op = 'u') AS update_count, count(*) FILTER (op = 'd') AS delete_count,
    count(*) FILTER (op = 't') AS truncate_count
FROM feed_events WHERE schema_name IS NOT NULL GROUP BY ALL
