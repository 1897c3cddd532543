-- The change events with their decoded header.
SELECT *,
    doc ->> '$.op' AS op,
    MAP {'r': 'read', 'c': 'insert', 'u': 'update', 'd': 'delete', 't': 'truncate'}[op] AS change_type,
    doc ->> '$.source.db' AS db_name,
    doc ->> '$.source.schema' AS schema_name,
    doc ->> '$.source.table' AS table_name,
    CASE WHEN json_type(doc, '$.source.ts_ms') = 'UBIGINT'
        THEN nullif(try_cast(doc ->> '$.source.ts_ms' AS BIGINT), 0)
    END AS commit_ms,
    epoch_ms(CASE WHEN commit_ms <= 9223340414454775 THEN commit_ms END) AS committed_at,
    if(json_type(doc, '$.source.txId') LIKE '%BIGINT', try_cast(doc ->> '$.source.txId' AS BIGINT), NULL) AS tx_id,
    if(json_type(doc, '$.source.lsn') LIKE '%BIGINT', try_cast(doc ->> '$.source.lsn' AS BIGINT), NULL) AS lsn,
    CASE WHEN json_type(doc, '$.before') = 'OBJECT' THEN json_extract(doc, '$.before') END AS old_row,
    CASE WHEN json_type(doc, '$.after') = 'OBJECT' THEN json_extract(doc, '$.after') END AS new_row
FROM feed_messages
WHERE change_type IS NOT NULL AND db_name IS NOT NULL AND table_name IS NOT NULL
