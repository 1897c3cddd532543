-- Inserts into the default schema per database and window of the count table.
SELECT db_name, sink_type, feed_end,
    time_bucket(span, arrived_at, origin) AS starts_at,
    starts_at + span AS ends_at,
    strftime(starts_at, '%Y-%m-%d %H:%M:%S.%g') AS window_start,
    strftime(ends_at, '%Y-%m-%d %H:%M:%S.%g') AS window_end,
    count(*)::INT AS insert_count
FROM feed_events, window_lengths
WHERE op = 'c' AND schema_name = 'public'
GROUP BY db_name, sink_type, feed_end, span, starts_at
