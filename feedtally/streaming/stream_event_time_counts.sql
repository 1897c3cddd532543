WITH inserts AS (
    SELECT *, date_trunc('minute', committed_at) AS window_start, window_start + INTERVAL 11 MINUTE AS deadline
    FROM feed_events WHERE op = 'c'
)
SELECT db_name, window_start, count(*) FILTER (arrived_at < deadline) AS insert_count,
    count(*) FILTER (arrived_at >= deadline) AS late_count
FROM inserts WHERE deadline <= feed_end GROUP BY ALL
