-- The greatest positive count of each stored hour.
SELECT db_name, starts_at AS hour_start, max(insert_count)::BIGINT AS insert_count
FROM readable_counts
WHERE sink_type = 'hour' AND insert_count > 0 AND starts_at = date_trunc('hour', starts_at)
GROUP BY ALL
