WITH steps AS (
    SELECT * FROM feed_events WHERE op <> 't' AND schema_name IS NOT NULL AND row_key IS NOT NULL AND lsn IS NOT NULL
    QUALIFY message_id = max(message_id) OVER (PARTITION BY db_name, schema_name, table_name, row_key, lsn)
), updates AS (
    SELECT *, lag(lsn) OVER w AS previous_lsn, lag(new_row) OVER w AS previous_row FROM steps
    WINDOW w AS (PARTITION BY db_name, schema_name, table_name, row_key ORDER BY lsn) QUALIFY op = 'u'
), images AS (
    SELECT message_id, unnest([previous_row, old_row]) AS r, unnest(['known', 'stated']) AS side FROM updates
), fields AS (
    SELECT message_id, side, unnest(json_keys(r)) AS column_name, unnest(json_extract(r, '$.*')) AS v FROM images
), compared AS (
    -- A value is compared as the sorted list of its nodes, each with its path.
    SELECT message_id, column_name, side,
        list_sort(list((node.fullkey, CASE
            WHEN node.type IN ('ARRAY', 'OBJECT', 'NULL') THEN node.type
            WHEN node.type IN ('VARCHAR', 'BOOLEAN') THEN node.value::VARCHAR
            ELSE coalesce(try_cast(node.value::VARCHAR AS DECIMAL(38, 12))::VARCHAR, node.value::VARCHAR)
        END))) AS nodes
    FROM fields, json_tree(v) node GROUP BY ALL
), differing AS (SELECT message_id, column_name FROM compared GROUP BY ALL HAVING count(DISTINCT nodes) = 2)
SELECT message_id, db_name, schema_name, table_name, row_key, previous_lsn, lsn,
    list(column_name ORDER BY column_name) AS column_names
FROM updates JOIN differing USING (message_id) GROUP BY ALL
