WITH entries AS (
    SELECT doc ->> '$.payload.source.db' AS db_name, doc ->> '$.payload.source.schema' AS schema_name,
        doc ->> '$.payload.source.table' AS table_name, "timestamp", unnest(doc -> '$.schema.fields[*]') AS entry
    FROM topic_values WHERE (doc ->> '$.payload.op') IN ('r', 'c', 'u', 'd', 't')
), declared AS (
    SELECT * EXCLUDE (entry), unnest(entry -> '$.fields[*]') AS col FROM entries
    WHERE (entry ->> '$.field') = 'after' AND db_name IS NOT NULL AND table_name IS NOT NULL
), spans AS (
    SELECT db_name, schema_name, table_name, col ->> '$.field' AS column_name, col ->> '$.type' AS declared_type,
        if(declared_type = 'bytes', col ->> '$.parameters.scale', NULL)::INT AS scale,
        count(*) AS event_count, min("timestamp") AS first_seen, max("timestamp") AS last_seen
    FROM declared GROUP BY ALL
)
SELECT * FROM spans QUALIFY count(*) OVER (PARTITION BY db_name, schema_name, table_name, column_name) > 1
