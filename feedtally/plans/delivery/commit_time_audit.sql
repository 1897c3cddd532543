SELECT db_name, arrived_at::DATE AS arrival_day,
    CASE WHEN commit_ms IS NULL THEN 'absent' WHEN committed_at IS NULL THEN 'unrepresentable'
        WHEN committed_at > arrived_at + INTERVAL 24 HOUR THEN 'far_ahead'
    END AS problem,
    count(*) AS event_count, count(*) FILTER (op = 'c') AS insert_count, min(message_id) AS first_message_id
FROM feed_events WHERE problem IS NOT NULL GROUP BY ALL
