WITH delays AS (
    SELECT db_name, sink_type, ends_at, epoch_ms(min(written_at)) - epoch_ms(ends_at) AS delay FROM readable_counts
    WHERE sink_type IN ('minute', 'hour', 'day') AND ends_at IS NOT NULL AND written_at IS NOT NULL
    GROUP BY db_name, sink_type, ends_at
)
SELECT db_name, sink_type, count(*) AS window_count, count(*) FILTER (delay < 0) AS early_count,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_ms,
    list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_ms, max(delay) AS max_ms
FROM delays GROUP BY db_name, sink_type
