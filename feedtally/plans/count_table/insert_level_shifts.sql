WITH days AS (
    SELECT db_name, hour_start::DATE AS day, sum(insert_count)::DOUBLE AS total FROM stored_hours GROUP BY ALL
), levels AS (
    SELECT db_name, s.day AS shift_day, d.day >= s.day AS is_later, d.total,
        median(d.total) OVER (PARTITION BY db_name, s.day) AS flat_level,
        median(d.total) OVER (PARTITION BY db_name, s.day, d.day >= s.day) AS run_level
    FROM days s JOIN days d USING (db_name)
)
SELECT db_name, shift_day, min(run_level) FILTER (NOT is_later) AS level_before,
    min(run_level) FILTER (is_later) AS level_after,
    sum(abs(total - flat_level))::BIGINT AS cost_flat, sum(abs(total - run_level))::BIGINT AS cost_split
FROM levels GROUP BY db_name, shift_day HAVING count_if(is_later) >= 4 AND count_if(NOT is_later) >= 4
QUALIFY row_number() OVER (PARTITION BY db_name ORDER BY cost_split, shift_day) = 1
