-- Every message, with `doc`: its envelope if that is one valid JSON object.
-- DuckDB also takes NaN, infinities and trailing commas, so those are looked for outside the strings.
SELECT *,
    CASE WHEN json_valid(envelope) AND regexp_matches(envelope, '^\s*\{')
        AND NOT regexp_matches(regexp_replace(envelope, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
        THEN envelope
    END::JSON AS doc,
    max(arrived_at) OVER () AS feed_end
FROM change_feed
