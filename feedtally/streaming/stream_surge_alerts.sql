WITH hours AS (
    SELECT db_name, date_trunc('hour', arrived_at) AS hour_start, count(*) AS insert_count
    FROM feed_events WHERE op = 'c' AND arrived_at < date_trunc('hour', feed_end) GROUP BY ALL
)
SELECT *, coalesce(sum(insert_count) OVER day_before, 0)::BIGINT AS previous_count
FROM hours
WINDOW day_before AS (
    PARTITION BY db_name ORDER BY hour_start RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING
)
QUALIFY insert_count >= 10 AND 4 * insert_count > previous_count
    AND hour_start >= min(hour_start) OVER (PARTITION BY db_name) + INTERVAL 24 HOUR
