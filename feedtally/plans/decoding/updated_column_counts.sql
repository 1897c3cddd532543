-- A value is compared as the sorted list of its nodes, each with its path.
WITH images AS (
    SELECT message_id, db_name, schema_name, table_name, unnest(['old', 'new']) AS side, unnest([old_row, new_row]) AS r
    FROM feed_events WHERE op = 'u' AND schema_name IS NOT NULL
), fields AS (
    SELECT * EXCLUDE (r), unnest(json_keys(r)) AS column_name, unnest(json_extract(r, '$.*')) AS v FROM images
), compared AS (
    SELECT message_id, db_name, schema_name, table_name, column_name, side, json_type(v) = 'NULL' AS is_null,
        list_sort(list((node.fullkey, CASE
            WHEN node.type IN ('ARRAY', 'OBJECT', 'NULL') THEN node.type
            WHEN node.type IN ('VARCHAR', 'BOOLEAN') THEN node.value::VARCHAR
            ELSE coalesce(try_cast(node.value::VARCHAR AS DECIMAL(38, 12))::VARCHAR, node.value::VARCHAR)
        END))) AS nodes
    FROM fields, json_tree(v) node GROUP BY ALL
)
SELECT db_name, schema_name, table_name, column_name, count(*) AS compared_count,
    count(*) FILTER (o.nodes <> n.nodes) AS changed_count, count(*) FILTER (n.is_null AND NOT o.is_null) AS nulled_count
FROM compared o JOIN compared n USING (message_id, db_name, schema_name, table_name, column_name)
WHERE o.side = 'old' AND n.side = 'new' GROUP BY ALL
