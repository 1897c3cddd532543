SELECT db_name, window_start, window_end, insert_count, sink_type, starts_at::DATE AS window_day FROM insert_windows
