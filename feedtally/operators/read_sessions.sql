-- Each database's closed sessions of reads from the default schema.
WITH marked AS (
    SELECT *, coalesce(arrived_at > lag(arrived_at) OVER w + INTERVAL 5 SECOND, true) AS opens
    FROM feed_events WHERE op = 'r' AND schema_name = 'public'
    WINDOW w AS (PARTITION BY db_name ORDER BY arrived_at)
), numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY db_name ORDER BY arrived_at) AS number FROM marked
)
SELECT db_name, min(arrived_at) AS session_start, max(arrived_at) + INTERVAL 5 SECOND AS session_end,
    count(*) AS read_count
FROM numbered GROUP BY db_name, number HAVING session_end <= max(feed_end)
