SELECT db_name, period_kind, date_trunc(period_kind, arrived_at)::DATE AS period_start,
    (period_start + ('1 ' || period_kind)::INTERVAL)::DATE AS period_end,
    count(*) AS insert_count, count(DISTINCT arrived_at::DATE)::INT AS active_days,
    period_end <= max(feed_end) AS is_closed
FROM feed_events, unnest(['week', 'month']) p (period_kind)
WHERE op = 'c' GROUP BY db_name, period_kind, period_start
