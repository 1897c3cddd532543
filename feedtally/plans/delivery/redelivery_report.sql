WITH copies AS (
    SELECT *, row_number() OVER w > 1 AS again, epoch_us(arrived_at) - epoch_us(first(arrived_at) OVER w) AS delay_us
    FROM feed_events WHERE op <> 'r' AND schema_name IS NOT NULL AND lsn IS NOT NULL
    WINDOW w AS (PARTITION BY db_name, schema_name, table_name, lsn, op, row_key ORDER BY arrived_at, message_id)
)
SELECT db_name, arrived_at::DATE AS arrival_day, count(*) AS delivered_count,
    count(*) FILTER (again) AS redelivered_count, count(*) FILTER (again AND op = 'c') AS redelivered_inserts,
    max(delay_us // 1000) FILTER (again) AS max_delay_ms
FROM copies GROUP BY ALL
