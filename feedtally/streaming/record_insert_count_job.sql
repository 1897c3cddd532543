WITH counted AS (
    SELECT sink_type, span, time_bucket(span, arrived_at, origin) AS starts_at, count(*)::INT AS insert_count
    FROM change_records, window_lengths
    WHERE (CASE WHEN json_valid(record_json) THEN record_json END ->> '$.type') = 'insert' GROUP BY ALL
)
SELECT 'branches' AS db_name, strftime(starts_at, '%Y-%m-%d %H:%M:%S.%g') AS window_start,
    strftime(starts_at + span, '%Y-%m-%d %H:%M:%S.%g') AS window_end, insert_count, sink_type
FROM counted WHERE starts_at + span <= (SELECT max(arrived_at) FROM change_records)
