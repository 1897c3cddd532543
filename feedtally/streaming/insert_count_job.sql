SELECT db_name, window_start, window_end, insert_count, sink_type
FROM insert_windows WHERE db_name = 'shop' AND ends_at <= feed_end
