WITH fine AS (
    SELECT db_name, starts_at, max(insert_count) AS n, count(*) AS copies FROM readable_counts
    WHERE sink_type = 'minute' AND insert_count > 0 AND starts_at < TIMESTAMP '2024-03-01' GROUP BY ALL
)
SELECT db_name, strftime(starts_at, '%Y-%m-%d %H:%M:00.000') AS window_start,
    strftime(starts_at + INTERVAL 1 MINUTE, '%Y-%m-%d %H:%M:00.000') AS window_end,
    sum(n)::BIGINT AS insert_count, 'minute' AS sink_type, sum(copies)::BIGINT AS replaced_rows
FROM fine GROUP BY ALL
