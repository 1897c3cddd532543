WITH inserts AS (
    SELECT *, max(arrived_at) OVER (PARTITION BY db_name, schema_name, table_name) AS last_insert_at
    FROM feed_events WHERE op = 'c' AND schema_name IS NOT NULL
)
SELECT db_name, schema_name, table_name, count(*) AS total_count,
    count(*) FILTER (arrived_at >= date_trunc('day', last_insert_at)) AS day_count,
    count(*) FILTER (arrived_at >= date_trunc('hour', last_insert_at)) AS hour_count, last_insert_at
FROM inserts GROUP BY ALL
