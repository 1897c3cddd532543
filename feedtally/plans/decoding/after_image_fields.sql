-- DuckDB spells numbers and nested escapes anew, so this agrees with the job where the sender spelled them as it does.
WITH fields AS (
    SELECT message_id, table_name, unnest(json_keys(new_row)) AS column_name, unnest(json_extract(new_row, '$.*')) AS v
    FROM feed_events
)
SELECT message_id, table_name, column_name,
    CASE
        WHEN json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN json_type(v) = 'VARCHAR' THEN 'string'
        ELSE lower(json_type(v))
    END AS value_kind,
    v ->> '$' AS value_text
FROM fields
