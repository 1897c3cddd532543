WITH loads AS (
    SELECT db_name, arrived_at, count(*) OVER (
        PARTITION BY db_name ORDER BY epoch_us(arrived_at) RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW
    ) AS recent
    FROM feed_events WHERE op = 'c'
)
SELECT db_name, arrived_at::DATE AS arrival_day, max(recent) AS peak_count,
    first(arrived_at ORDER BY recent DESC, arrived_at) AS peak_at, count(*) AS insert_count
FROM loads GROUP BY ALL
