SELECT db_name, schema_name, table_name,
    row_number() OVER (
        PARTITION BY db_name, schema_name, table_name ORDER BY min(arrived_at), min(message_id)
    )::INT AS version,
    list_sort(json_keys(new_row)) AS column_names,
    count(*) AS event_count, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM feed_events WHERE schema_name IS NOT NULL AND len(json_keys(new_row)) > 0
GROUP BY db_name, schema_name, table_name, column_names
