-- Stored rows with their times, which are null unless they print back exactly as they were written.
WITH parsed AS (
    SELECT *, try_cast(window_start AS TIMESTAMP) AS s, try_cast(window_end AS TIMESTAMP) AS e,
        try_cast(emitted_at AS TIMESTAMP) AS w
    FROM count_history
)
SELECT * EXCLUDE (s, e, w),
    CASE WHEN strftime(s, '%Y-%m-%d %H:%M:%S.%g') = window_start THEN s END AS starts_at,
    CASE WHEN strftime(e, '%Y-%m-%d %H:%M:%S.%g') = window_end THEN e END AS ends_at,
    CASE WHEN strftime(w, '%Y-%m-%d %H:%M:%S') = emitted_at THEN w END AS written_at
FROM parsed
