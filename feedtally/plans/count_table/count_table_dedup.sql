SELECT db_name, window_start, window_end, insert_count, emitted_at, sink_type, count(*) OVER w AS copies
FROM count_history WHERE sink_type IS NOT NULL AND window_start IS NOT NULL
WINDOW w AS (PARTITION BY db_name, sink_type, window_start)
QUALIFY row_number() OVER (
    w ORDER BY insert_count DESC NULLS LAST, emitted_at DESC NULLS LAST, window_end DESC NULLS LAST
) = 1
