SELECT db_name, lsn, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival, count(*) AS read_count,
    count(DISTINCT (schema_name, table_name)) AS table_count,
    count(*) FILTER ((doc ->> '$.source.snapshot') = 'last') > 0 AS is_complete
FROM feed_events WHERE op = 'r' AND schema_name IS NOT NULL AND lsn IS NOT NULL GROUP BY ALL
