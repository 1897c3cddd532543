WITH RECURSIVE kept AS (
    SELECT [db_name, schema_name, table_name] AS name, lsn, op, min_by(row_key, message_id) AS key FROM feed_events
    WHERE op IN ('c', 'd') AND schema_name IS NOT NULL AND lsn IS NOT NULL AND row_key IS NOT NULL GROUP BY ALL
), renames AS (
    SELECT name, lsn, d.key AS old_key, c.key AS new_key FROM kept d JOIN kept c USING (name, lsn)
    WHERE d.op = 'd' AND c.op = 'c' AND d.key <> c.key
), links AS (
    SELECT *, (
        SELECT min(s.lsn) FROM renames s WHERE s.name = r.name AND s.old_key = r.new_key AND s.lsn > r.lsn
    ) AS next_lsn
    FROM renames r
), walk AS (
    SELECT *, new_key AS final_key, 0::BIGINT AS later_changes FROM links
    UNION ALL
    SELECT w.name, w.lsn, w.old_key, w.new_key, l.next_lsn, l.new_key, w.later_changes + 1
    FROM walk w JOIN links l ON l.name = w.name AND l.lsn = w.next_lsn
)
SELECT name[1] AS db_name, name[2] AS schema_name, name[3] AS table_name, lsn, old_key, new_key, final_key,
    later_changes
FROM walk WHERE next_lsn IS NULL
