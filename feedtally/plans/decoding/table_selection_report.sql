SELECT job_id, schema_name, table_name, verdict, count(*) AS event_count
FROM judged_events WHERE schema_name IS NOT NULL GROUP BY ALL
