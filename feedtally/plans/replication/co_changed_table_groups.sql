WITH RECURSIVE members AS (
    SELECT DISTINCT db_name, tx_id, [schema_name, table_name] AS name FROM feed_events
    WHERE op <> 'r' AND schema_name IS NOT NULL AND tx_id IS NOT NULL
), links AS (
    SELECT DISTINCT db_name, a.name, b.name AS other FROM members a JOIN members b USING (db_name, tx_id)
), reach AS (
    SELECT * FROM links
    UNION
    SELECT r.db_name, r.name, l.other FROM reach r JOIN links l ON l.db_name = r.db_name AND l.name = r.other
)
SELECT db_name, name[1] AS schema_name, name[2] AS table_name, min(other)[1] AS group_schema,
    min(other)[2] AS group_table, count(*) AS group_size
FROM reach GROUP BY db_name, name
