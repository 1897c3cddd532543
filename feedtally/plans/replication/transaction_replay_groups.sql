-- Labels spread along the links from every transaction that has no lesser neighbour.
WITH RECURSIVE changes AS (
    SELECT db_name, tx_id,
        if(row_key IS NULL, tx_id, min(tx_id) OVER (PARTITION BY db_name, schema_name, table_name, row_key)) AS hub
    FROM feed_events WHERE op IN ('c', 'u', 'd') AND schema_name IS NOT NULL AND tx_id IS NOT NULL
), links AS (
    SELECT db_name, tx_id, hub AS other FROM changes UNION SELECT db_name, hub, tx_id FROM changes
), reach AS (
    SELECT db_name, tx_id, tx_id AS label FROM links GROUP BY db_name, tx_id HAVING tx_id <= min(other)
    UNION
    SELECT db_name, other, label FROM reach JOIN links USING (db_name, tx_id) WHERE label < other
)
SELECT db_name, tx_id, min(label) AS group_id, count(*) OVER (PARTITION BY db_name, min(label)) AS group_size
FROM reach GROUP BY db_name, tx_id
