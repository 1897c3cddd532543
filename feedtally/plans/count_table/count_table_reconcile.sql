WITH recounted AS (
    SELECT db_name, starts_at AS hour_start, insert_count AS n FROM insert_windows WHERE sink_type = 'hour'
), audited AS (
    SELECT db_name, max(hour_start) AS last_hour FROM stored_hours SEMI JOIN recounted USING (db_name) GROUP BY ALL
), hours AS (
    SELECT db_name, hour_start, coalesce(n, 0)::BIGINT AS feed_count, coalesce(insert_count, 0) AS stored_count
    FROM recounted FULL JOIN stored_hours USING (db_name, hour_start)
)
SELECT hours.*,
    CASE WHEN stored_count = 0 THEN 'not_stored' WHEN feed_count = 0 THEN 'not_in_feed'
        WHEN feed_count = stored_count THEN 'equal' ELSE 'different'
    END AS verdict
FROM hours JOIN audited USING (db_name)
WHERE hour_start BETWEEN (SELECT date_trunc('hour', min(arrived_at)) FROM change_feed) AND last_hour
