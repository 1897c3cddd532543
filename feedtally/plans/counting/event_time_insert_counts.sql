WITH counted AS (
    SELECT db_name, seconds, epoch_ms(commit_ms - commit_ms % (seconds * 1000::BIGINT)) AS starts_at, count(*) AS n
    FROM feed_events, unnest([10, 60, 3600, 28800, 86400, 604800, 2592000]) w (seconds)
    WHERE op = 'c' AND committed_at IS NOT NULL GROUP BY ALL
)
SELECT db_name, seconds AS window_seconds, strftime(starts_at, '%Y-%m-%d %H:%M:%S.%g') AS window_start,
    strftime(starts_at + to_seconds(seconds), '%Y-%m-%d %H:%M:%S.%g') AS window_end, n AS insert_count,
    CASE WHEN seconds < 3600 THEN 'minute' WHEN seconds < 86400 THEN 'hour' ELSE 'day' END AS sink_type
FROM counted
