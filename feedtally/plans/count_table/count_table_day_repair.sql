WITH days AS (
    SELECT db_name, date_trunc('day', hour_start)::TIMESTAMP AS starts_at, sum(insert_count) AS total, count(*) AS found
    FROM stored_hours GROUP BY ALL
), present AS (SELECT * FROM readable_counts WHERE sink_type = 'day' AND insert_count > 0)
SELECT db_name, strftime(starts_at, '%Y-%m-%d %H:%M:%S.%g') AS window_start,
    strftime(starts_at + INTERVAL 1 DAY, '%Y-%m-%d %H:%M:%S.%g') AS window_end,
    total::BIGINT AS insert_count, 'day' AS sink_type, found::INT AS hours_found
FROM days ANTI JOIN present USING (db_name, starts_at)
