-- Events with their job's name, time zone and verdict on their table. The patterns must be valid.
SELECT e.*, j.db_name AS job_db_name,
    CASE WHEN j.host_zone IN (SELECT name FROM pg_timezone_names() WHERE name LIKE '%/%')
        THEN j.host_zone ELSE 'UTC'
    END AS zone_name,
    CASE
        WHEN j.job_id IS NULL THEN 'no_job'
        WHEN NOT list_contains(j.schema_list, e.schema_name) THEN 'schema_excluded'
        WHEN len([p FOR p IN j.table_list IF regexp_full_match(e.schema_name || '.' || e.table_name, p)]) = 0
            THEN 'table_excluded'
        ELSE 'selected'
    END AS verdict
FROM feed_events e LEFT JOIN capture_jobs j ON e.job_id = j.job_id
