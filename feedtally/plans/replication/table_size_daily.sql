WITH changes AS (
    SELECT *, committed_at::DATE AS commit_day, (db_name, schema_name, table_name) AS source_table FROM feed_events
    WHERE op IN ('c', 'd', 't') AND schema_name IS NOT NULL AND lsn IS NOT NULL AND committed_at IS NOT NULL
    QUALIFY message_id = min(message_id) OVER (PARTITION BY db_name, schema_name, table_name, lsn, op, row_key)
), dumped AS (
    SELECT db_name, schema_name, table_name,
        count(DISTINCT row_key) + count(DISTINCT dump_id) FILTER (row_key IS NULL) AS opening
    FROM table_dump GROUP BY ALL
), eras AS (
    SELECT *, count_if(op = 't') OVER w AS era, row_number() OVER w AS step FROM changes
    WINDOW w AS (PARTITION BY source_table ORDER BY commit_day, lsn, message_id)
), sizes AS (
    SELECT *, if(era = 0, coalesce(opening, 0), 0)
        + sum((op = 'c')::INT - (op = 'd')::INT) OVER (PARTITION BY source_table, era ORDER BY step) AS size
    FROM eras LEFT JOIN dumped USING (db_name, schema_name, table_name)
)
SELECT db_name, schema_name, table_name, commit_day, count(*) FILTER (op = 'c') AS insert_count,
    count(*) FILTER (op = 'd') AS delete_count, max_by(size, step)::BIGINT AS closing_rows
FROM sizes GROUP BY ALL
