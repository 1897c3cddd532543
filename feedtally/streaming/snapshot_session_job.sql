SELECT session_start, session_end, read_count, '窗口的大小是：' || read_count AS message
FROM read_sessions WHERE db_name = 'shop'
