WITH changes AS (
    SELECT db_name, tx_id, schema_name, table_name, lsn, op, row_key, min(arrived_at) AS arrival FROM feed_events
    WHERE op <> 'r' AND schema_name IS NOT NULL AND tx_id IS NOT NULL AND lsn IS NOT NULL GROUP BY ALL
)
SELECT db_name, tx_id, count(*) AS change_count, count(*) FILTER (op = 'c') AS insert_count,
    count(DISTINCT (schema_name, table_name)) AS table_count, min(arrival) AS first_arrival,
    max(arrival) AS last_arrival, count(DISTINCT time_bucket(INTERVAL 10 SECOND, arrival)) AS window_count
FROM changes GROUP BY ALL
