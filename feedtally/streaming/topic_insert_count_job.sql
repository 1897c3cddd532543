WITH subscribed AS (
    SELECT *, if(json_exists(doc, '$.payload'), doc -> '$.payload', doc) AS sent, max("timestamp") OVER () AS feed_end
    FROM topic_values WHERE starts_with(topic, 'shop.public.')
), counted AS (
    SELECT sink_type, span, feed_end, time_bucket(span, "timestamp", origin) AS starts_at, count(*)::INT AS insert_count
    FROM subscribed, window_lengths
    WHERE (sent ->> '$.op') = 'c' AND (sent ->> '$.source.db') IS NOT NULL AND (sent ->> '$.source.table') IS NOT NULL
    GROUP BY ALL
)
SELECT 'shop' AS db_name,
    strftime(timezone('Europe/Berlin', timezone('UTC', starts_at)), '%Y-%m-%d %H:%M:%S.%g') AS window_start,
    strftime(timezone('Europe/Berlin', timezone('UTC', starts_at + span)), '%Y-%m-%d %H:%M:%S.%g') AS window_end,
    insert_count, sink_type, starts_at
FROM counted WHERE starts_at + span <= feed_end
