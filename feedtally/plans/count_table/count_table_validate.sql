SELECT db_name, window_start, window_end, insert_count, emitted_at, sink_type,
    CASE
        WHEN (span > 0) IS NOT TRUE THEN 'bad_bounds'
        WHEN epoch_ms(starts_at) % span <> 0 THEN 'misaligned'
        WHEN sink_type IS DISTINCT FROM if(span < 3600000, 'minute', if(span < 86400000, 'hour', 'day'))
            THEN 'bad_label'
        WHEN (insert_count >= 1) IS NOT TRUE THEN 'bad_count'
        WHEN written_at IS NULL THEN 'bad_emit_time'
    END AS reason
FROM (SELECT *, epoch_ms(ends_at) - epoch_ms(starts_at) AS span FROM readable_counts)
WHERE reason IS NOT NULL
