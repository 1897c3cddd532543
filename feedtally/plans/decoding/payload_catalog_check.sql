WITH checked AS (
    SELECT * FROM feed_events SEMI JOIN source_columns USING (schema_name, table_name) WHERE new_row IS NOT NULL
), present AS (
    SELECT message_id, unnest(json_keys(new_row)) AS column_name, unnest(json_type(new_row, '$.*')) AS kind FROM checked
), listed AS (
    SELECT message_id, column_name, data_type, is_nullable
    FROM checked JOIN source_columns USING (schema_name, table_name)
), findings AS (
    SELECT message_id, column_name,
        CASE
            WHEN data_type IS NULL THEN 'unknown_column'
            WHEN kind IS NULL THEN 'missing_column'
            WHEN kind = 'NULL' THEN if(is_nullable, NULL, 'null_value')
            WHEN data_type IN ('bigint', 'integer', 'double', 'date', 'timestamp')
                    AND kind NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                OR data_type IN ('text', 'numeric') AND kind <> 'VARCHAR'
                OR data_type IN ('boolean', 'array') AND kind <> upper(data_type)
                OR data_type = 'point' AND kind <> 'OBJECT'
                THEN 'wrong_type'
        END AS problem
    FROM present FULL JOIN listed USING (message_id, column_name)
)
SELECT db_name, schema_name, table_name, column_name, problem, count(*) AS event_count, min(arrived_at) AS first_seen
FROM findings JOIN checked USING (message_id) WHERE problem IS NOT NULL GROUP BY ALL
