WITH counted AS (
    SELECT db_name, arrived_at::DATE AS arrival_day, schema_name, table_name, count(*) AS insert_count
    FROM feed_events WHERE op = 'c' AND schema_name IS NOT NULL GROUP BY ALL
)
SELECT db_name, arrival_day, row_number() OVER (w ORDER BY insert_count DESC, schema_name, table_name)::INT AS place,
    schema_name, table_name, insert_count, insert_count / sum(insert_count) OVER w AS insert_share
FROM counted WINDOW w AS (PARTITION BY db_name, arrival_day) QUALIFY place <= 3
