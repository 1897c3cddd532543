SELECT message_id, job_id, arrived_at,
    CASE
        WHEN envelope IS NULL THEN 'tombstone'
        WHEN doc IS NULL THEN 'malformed'
        WHEN (doc ->> '$.source.db') IS NULL OR (doc ->> '$.source.table') IS NULL THEN 'no_source'
        ELSE 'bad_op'
    END AS reason,
    envelope
FROM feed_messages ANTI JOIN feed_events USING (message_id)
