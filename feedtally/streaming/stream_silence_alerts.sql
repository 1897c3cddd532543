WITH arrivals AS (
    SELECT job_id, arrived_at, lead(arrived_at) OVER (PARTITION BY job_id ORDER BY arrived_at) AS next_at,
        max(arrived_at) OVER () AS feed_end
    FROM change_feed
), pauses AS (
    SELECT job_id, arrived_at AS silent_from, coalesce(next_at, feed_end) AS silent_until,
        if(next_at IS NULL, 'ongoing', 'resumed') AS state
    FROM arrivals
    UNION ALL
    SELECT job_id, (SELECT min(arrived_at) FROM change_feed), (SELECT max(arrived_at) FROM change_feed), 'never_seen'
    FROM capture_jobs ANTI JOIN change_feed USING (job_id)
)
SELECT * FROM pauses WHERE silent_until > silent_from + INTERVAL 6 HOUR
