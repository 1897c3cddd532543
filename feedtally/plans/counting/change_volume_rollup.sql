SELECT
    CASE grouping(db_name, schema_name, table_name)
        WHEN 0 THEN 'table' WHEN 1 THEN 'schema' WHEN 3 THEN 'database' ELSE 'total'
    END AS grain,
    db_name, schema_name, table_name, count(*) AS event_count, count(*) FILTER (op = 'c') AS insert_count,
    sum(strlen(envelope))::BIGINT AS envelope_bytes,
    sum(strlen(envelope)) / (SELECT sum(strlen(envelope)) FROM feed_events) AS byte_share
FROM feed_events GROUP BY ROLLUP (db_name, schema_name, table_name) HAVING count(*) > 0
