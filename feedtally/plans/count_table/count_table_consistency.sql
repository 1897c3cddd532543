WITH fine AS (
    SELECT db_name, starts_at, max(insert_count) AS n FROM readable_counts
    WHERE sink_type = 'minute' AND insert_count > 0 AND starts_at IS NOT NULL GROUP BY ALL
), summed AS (
    SELECT db_name, date_trunc('hour', starts_at) AS hour_start, count(*) AS fine_windows, sum(n)::BIGINT AS fine_sum
    FROM fine GROUP BY ALL
)
SELECT summed.*, insert_count AS hour_count,
    coalesce(['fine_lower', 'equal', 'fine_higher'][2 + sign(fine_sum - insert_count)], 'no_hour_row') AS verdict
FROM summed LEFT JOIN stored_hours USING (db_name, hour_start)
