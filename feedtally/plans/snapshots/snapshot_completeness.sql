WITH delivered AS (
    SELECT db_name, schema_name, table_name, row_key, count(*) AS times_read
    FROM feed_events WHERE op = 'r' AND schema_name IS NOT NULL AND row_key IS NOT NULL GROUP BY ALL
), dumped AS (
    SELECT DISTINCT db_name, schema_name, table_name, row_key, true AS held FROM table_dump WHERE row_key IS NOT NULL
)
SELECT db_name, schema_name, table_name, count(held) AS dumped_keys, count(times_read) AS read_keys,
    count(*) - count(times_read) AS missing_keys, count(*) - count(held) AS extra_keys,
    coalesce(sum(times_read - 1), 0)::BIGINT AS repeated_reads,
    CASE WHEN read_keys = 0 THEN 'no_snapshot' WHEN missing_keys > 0 THEN 'incomplete' ELSE 'complete' END AS verdict
FROM delivered FULL JOIN dumped USING (db_name, schema_name, table_name, row_key)
GROUP BY db_name, schema_name, table_name
