WITH marked AS (
    SELECT *, if(arrived_at <= lag(arrived_at) OVER w + INTERVAL 5 SECOND, NULL, arrived_at) AS opened
    FROM feed_events WHERE op = 'r' AND schema_name IS NOT NULL
    WINDOW w AS (PARTITION BY db_name ORDER BY arrived_at)
), sessions AS (
    SELECT *, max(opened) OVER (PARTITION BY db_name ORDER BY arrived_at) AS session_start FROM marked
)
SELECT db_name, session_start, schema_name, table_name, count(*) AS read_count,
    count(DISTINCT row_key) AS distinct_keys, sum(strlen(envelope))::BIGINT AS envelope_bytes,
    count(*) / sum(count(*)) OVER (PARTITION BY db_name, session_start) AS read_share
FROM sessions GROUP BY db_name, session_start, schema_name, table_name
