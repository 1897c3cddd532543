WITH inserts AS (
    SELECT db_name, max(commit_ms) OVER (
        PARTITION BY db_name ORDER BY epoch_us(arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - commit_ms AS lateness
    FROM feed_events WHERE op = 'c' AND commit_ms IS NOT NULL
)
SELECT db_name, delay_seconds, count(*) AS insert_count,
    count(*) FILTER (lateness > delay_seconds * 1000) AS late_count, late_count / insert_count AS late_share
FROM inserts, unnest([0, 10, 60, 600, 3600, 86400]) d (delay_seconds) GROUP BY db_name, delay_seconds
