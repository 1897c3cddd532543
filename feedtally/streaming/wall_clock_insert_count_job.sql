SELECT db_name, 'minute' AS sink_type, count(*) AS insert_count
FROM feed_events WHERE op = 'c' AND schema_name = 'public' GROUP BY db_name
