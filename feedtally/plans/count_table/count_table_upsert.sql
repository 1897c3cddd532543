WITH target AS (
    SELECT * FROM count_history WHERE sink_type IS NOT NULL AND window_start IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY db_name, sink_type, window_start ORDER BY insert_count DESC NULLS LAST, window_end DESC NULLS LAST
    ) = 1
), fresh AS (SELECT * FROM insert_windows WHERE ends_at <= feed_end)
SELECT db_name, window_start, coalesce(f.window_end, t.window_end) AS window_end,
    coalesce(f.insert_count, t.insert_count) AS insert_count, sink_type,
    CASE WHEN f.db_name IS NULL THEN 'kept' WHEN t.db_name IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM target t FULL JOIN fresh f USING (db_name, sink_type, window_start)
