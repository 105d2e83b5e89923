-- Each document's group under links of a Jaccard similarity of 0.75 between five-word shingles.
WITH RECURSIVE texts AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, shingle
    FROM (
        SELECT doc_id,
               unnest([words[n:n + 4] FOR n IN range(1, greatest(len(words) - 3, 2))]) AS shingle
        FROM texts WHERE len(words) > 0
    )
), sizes AS MATERIALIZED (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT a, b
    FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
        FROM shingles AS x JOIN shingles AS y USING (shingle) GROUP BY ALL
    )
    JOIN sizes AS x ON x.doc_id = a JOIN sizes AS y ON y.doc_id = b
    WHERE 100 * common >= 75 * (x.size + y.size - common)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id,
       doc_id = min(other) AS kept
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id, size
