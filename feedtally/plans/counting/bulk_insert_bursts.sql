WITH marked AS (
    SELECT *, if(arrived_at <= lag(arrived_at) OVER w + INTERVAL 5 SECOND, NULL, arrived_at) AS opened
    FROM feed_events WHERE op = 'c' AND schema_name IS NOT NULL
    WINDOW w AS (PARTITION BY db_name, schema_name, table_name ORDER BY arrived_at)
), bursts AS (
    SELECT *, max(opened) OVER (PARTITION BY db_name, schema_name, table_name ORDER BY arrived_at) AS first_arrival
    FROM marked
)
SELECT db_name, schema_name, table_name, first_arrival, max(arrived_at) AS last_arrival, count(*) AS insert_count,
    count(DISTINCT tx_id) AS transaction_count
FROM bursts GROUP BY ALL HAVING count(*) >= 10
