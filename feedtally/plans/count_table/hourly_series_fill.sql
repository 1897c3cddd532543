WITH calendar AS (
    SELECT db_name, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM stored_hours GROUP BY db_name
), runs AS (
    SELECT *, count(insert_count) OVER (PARTITION BY db_name ORDER BY hour_start) AS run
    FROM calendar LEFT JOIN stored_hours USING (db_name, hour_start)
)
SELECT db_name, hour_start, coalesce(runs.insert_count, 0) AS insert_count,
    if(runs.insert_count IS NULL, count(*) OVER (PARTITION BY db_name, run) - 1, 0)::INT AS gap_hours
FROM runs
