SELECT * FROM current_rows_merge
