WITH fields AS (
    SELECT message_id, db_name,
        [if(json_type(new_row, p) LIKE '%BIGINT', try_cast(json_extract_string(new_row, p) AS BIGINT), NULL)
            FOR p IN ['$.id', '$.account_id', '$.due_on', '$.created_at']] AS numbers,
        [if(json_type(new_row, p) = 'VARCHAR', json_extract_string(new_row, p), NULL)
            FOR p IN ['$.status', '$.amount', '$.note']] AS texts
    FROM feed_events WHERE op IN ('r', 'c', 'u') AND schema_name = 'public' AND table_name = 'invoices'
), amounts AS (
    SELECT *,
        CASE WHEN regexp_full_match(texts[2], '[A-Za-z0-9+/]{2,}={0,2}') AND len(texts[2]) % 4 = 0
            THEN [('0x' || pair)::HUGEINT FOR pair IN regexp_extract_all(hex(from_base64(texts[2])), '..')]
        END AS bytes,
        try(list_reduce(bytes, lambda total, byte: total * 256 + byte, if(bytes[1] >= 128, -1, 0)::HUGEINT)) AS cents
    FROM fields
)
SELECT message_id, db_name, numbers[1] AS invoice_id, numbers[2] AS account_id, texts[1] AS status,
    (try_cast(cents AS DECIMAL(12, 0)) * 0.01)::DECIMAL(12, 2) AS amount,
    DATE '1970-01-01' + if(numbers[3] BETWEEN -719162 AND 2932896, numbers[3], NULL)::INT AS due_on,
    make_timestamp(if(numbers[4] BETWEEN -62135596800000000 AND 253402300799999999, numbers[4], NULL)) AS created_at,
    texts[3] AS note
FROM amounts
