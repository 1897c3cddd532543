WITH delivered AS (SELECT * FROM feed_events WHERE op = 'r' AND schema_name IS NOT NULL)
SELECT 'feed' AS origin, message_id AS source_id, db_name, schema_name, table_name, row_key, change_type,
    arrived_at AS seen_at
FROM delivered
UNION ALL
SELECT 'dump', max(dump_id), db_name, schema_name, table_name, row_key, 'read', max_by(dumped_at, dump_id)
FROM table_dump ANTI JOIN delivered USING (db_name, schema_name, table_name, row_key)
WHERE row_key IS NOT NULL GROUP BY ALL
UNION ALL
SELECT DISTINCT 'dump', dump_id, db_name, schema_name, table_name, row_key, 'read', dumped_at
FROM table_dump ANTI JOIN delivered USING (db_name, schema_name, table_name) WHERE row_key IS NULL
