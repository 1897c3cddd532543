WITH judged AS (
    SELECT m.*, e.message_id IS NOT NULL AS is_event, e.commit_ms, e.lsn,
        (m.doc ->> '$.source.db') IS NOT NULL AND (m.doc ->> '$.source.table') IS NOT NULL AS has_source
    FROM feed_messages m LEFT JOIN feed_events e ON m.message_id = e.message_id
)
SELECT job_id, arrived_at::DATE AS arrival_day, count(*) AS message_count, count(*) FILTER (is_event) AS event_count,
    count(*) FILTER (envelope IS NULL) AS tombstone_count,
    count(*) FILTER (envelope IS NOT NULL AND doc IS NULL) AS malformed_count,
    count(*) FILTER (doc IS NOT NULL AND NOT has_source) AS no_source_count,
    count(*) FILTER (has_source AND NOT is_event) AS bad_op_count,
    count(*) FILTER (commit_ms > epoch_ms(arrived_at)) AS fast_clock_count,
    max(lsn) AS last_lsn, max(arrived_at) AS last_arrival
FROM judged GROUP BY ALL
