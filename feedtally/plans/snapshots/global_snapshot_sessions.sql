WITH marked AS (
    SELECT *, if(arrived_at <= lag(arrived_at) OVER w + to_seconds(gap_seconds), NULL, arrived_at) AS opened
    FROM feed_events, unnest([5, 60, 600]) g (gap_seconds) WHERE op = 'r'
    WINDOW w AS (PARTITION BY gap_seconds ORDER BY arrived_at)
), sessions AS (
    SELECT *, max(opened) OVER (PARTITION BY gap_seconds ORDER BY arrived_at) AS session_start FROM marked
)
SELECT gap_seconds, session_start, max(arrived_at) + to_seconds(gap_seconds) AS session_end, count(*) AS read_count,
    count(DISTINCT db_name) AS database_count
FROM sessions GROUP BY gap_seconds, session_start
