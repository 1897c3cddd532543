WITH clocks AS (
    SELECT delivery_no, max(max("timestamp")) OVER (ORDER BY delivery_no) AS clock
    FROM topic_records GROUP BY delivery_no
)
SELECT c.delivery_no, topic, "partition" AS partition_no,
    count(*) FILTER (r.delivery_no = c.delivery_no) AS fetched_count,
    max("offset") FILTER (r.delivery_no <= c.delivery_no) + 1 AS next_offset,
    coalesce(
        next_offset - min("offset") FILTER (r.delivery_no <= c.delivery_no)
            - count(DISTINCT "offset") FILTER (r.delivery_no <= c.delivery_no),
        0
    ) AS missing_offsets,
    count(*) FILTER (r.delivery_no > c.delivery_no) AS backlog_count,
    min("timestamp") FILTER (r.delivery_no > c.delivery_no) AS oldest_waiting
FROM clocks c JOIN topic_records r ON r."timestamp" <= c.clock
GROUP BY c.delivery_no, topic, "partition"
