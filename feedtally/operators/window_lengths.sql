-- The windows of the count table.
SELECT *, TIMESTAMP '1970-01-01' AS origin
FROM (VALUES (INTERVAL 10 SECOND, 'minute'), (INTERVAL 1 HOUR, 'hour'), (INTERVAL 24 HOUR, 'day')) w (span, sink_type)
