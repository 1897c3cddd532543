WITH days AS (
    SELECT db_name, hour_start::DATE AS count_day, sum(insert_count)::BIGINT AS n FROM stored_hours GROUP BY ALL
)
SELECT d.db_name, d.count_day, d.n AS insert_count, sum(e.n)::BIGINT AS running_total,
    sum(e.n) FILTER (e.count_day > d.count_day - 7) / 7 AS mean_7d,
    d.n / sum(e.n) FILTER (e.count_day = d.count_day - 7) AS week_ratio
FROM days d JOIN days e ON d.db_name = e.db_name AND e.count_day <= d.count_day
GROUP BY d.db_name, d.count_day, d.n
