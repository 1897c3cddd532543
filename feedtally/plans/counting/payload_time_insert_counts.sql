WITH inserts AS (
    SELECT *,
        if(json_type(new_row, '$.created_at') = 'UBIGINT', try_cast(new_row ->> '$.created_at' AS BIGINT), NULL) AS own,
        make_timestamp(if(own BETWEEN 1 AND 9223340414454775807, own, NULL)) AS created_at
    FROM feed_events WHERE op = 'c' AND schema_name IS NOT NULL
)
SELECT db_name, schema_name, table_name, coalesce(created_at, committed_at, arrived_at)::DATE AS insert_day,
    CASE WHEN created_at IS NOT NULL THEN 'row' WHEN committed_at IS NOT NULL THEN 'commit' ELSE 'arrival'
    END AS time_source,
    count(*) AS insert_count
FROM inserts GROUP BY ALL
