WITH days AS (
    SELECT job_id, timezone(zone_name, timezone('UTC', arrived_at))::DATE AS local_day, zone_name, count(*) AS n
    FROM judged_events WHERE op = 'c' GROUP BY ALL
)
SELECT job_id, local_day, zone_name, timezone('UTC', timezone(zone_name, local_day::TIMESTAMP)) AS starts_at,
    date_diff('minute', starts_at, timezone('UTC', timezone(zone_name, (local_day + 1)::TIMESTAMP)))::INT
        AS day_minutes,
    n AS insert_count
FROM days
