WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS w FROM documents
), shingled AS (
    SELECT doc_id,
        if(len(w) < 2, w, list_distinct(list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1]))) AS s
    FROM worded
), elements AS (SELECT doc_id, len(s) AS n, unnest(s) AS shingle FROM shingled),
linked AS (
    SELECT a.doc_id, b.doc_id AS other FROM elements a JOIN elements b USING (shingle)
    WHERE 100 * least(a.n, b.n) >= 80 * greatest(a.n, b.n)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT r.doc_id, l.other FROM reached r JOIN linked l ON l.doc_id = r.other
)
SELECT doc_id, any_value(len(s)) AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM shingled JOIN reached USING (doc_id) GROUP BY doc_id
