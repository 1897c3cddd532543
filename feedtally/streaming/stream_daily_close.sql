WITH hours AS (
    SELECT db_name, arrived_at::DATE AS arrival_day, hour(arrived_at)::INT AS hour, count(*) AS n
    FROM feed_events WHERE op = 'c' AND arrived_at::DATE < feed_end::DATE GROUP BY ALL
)
SELECT db_name, arrival_day, sum(n)::BIGINT AS insert_count, count(*)::INT AS active_hours,
    first(hour ORDER BY n DESC, hour) AS busiest_hour, max(n) AS busiest_count
FROM hours GROUP BY ALL
