WITH counted AS (
    SELECT job_db_name, zone_name, sink_type, span, feed_end, time_bucket(span, arrived_at, origin) AS starts_at,
        count(*)::INT AS insert_count
    FROM judged_events, window_lengths
    WHERE op = 'c' AND schema_name IS NOT NULL AND verdict = 'selected' GROUP BY ALL
)
SELECT job_db_name AS db_name,
    strftime(timezone(zone_name, timezone('UTC', starts_at)), '%Y-%m-%d %H:%M:%S.%g') AS window_start,
    strftime(timezone(zone_name, timezone('UTC', starts_at + span)), '%Y-%m-%d %H:%M:%S.%g') AS window_end,
    insert_count, sink_type, starts_at
FROM counted WHERE starts_at + span <= feed_end
