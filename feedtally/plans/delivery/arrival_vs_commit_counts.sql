WITH inserts AS (
    SELECT db_name, date_trunc('hour', arrived_at) AS arrived, date_trunc('hour', committed_at) AS committed
    FROM feed_events WHERE op = 'c' AND committed_at IS NOT NULL
), by_arrival AS (
    SELECT db_name, arrived AS hour_start, count(*) AS a, count(*) FILTER (arrived = committed) AS b
    FROM inserts GROUP BY ALL
), by_commit AS (SELECT db_name, committed AS hour_start, count(*) AS c FROM inserts GROUP BY ALL)
SELECT db_name, hour_start, coalesce(a, 0) AS arrived_count, coalesce(c, 0) AS committed_count,
    coalesce(b, 0) AS both_count
FROM by_arrival FULL JOIN by_commit USING (db_name, hour_start)
