SELECT db_name, time_bucket(INTERVAL 10 MINUTE, arrived_at) - to_minutes(back) AS window_start,
    window_start + INTERVAL 1 HOUR AS window_end, count(*) AS insert_count
FROM feed_events, range(0, 60, 10) r (back)
WHERE op = 'c' AND window_end <= feed_end GROUP BY db_name, window_start
