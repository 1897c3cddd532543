-- Every topic record, with `doc`: its value if that is one valid JSON object.
SELECT *,
    CASE WHEN json_valid(value) AND regexp_matches(value, '^\s*\{')
        AND NOT regexp_matches(regexp_replace(value, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
        THEN value
    END::JSON AS doc
FROM topic_records
