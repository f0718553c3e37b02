-- Every two documents with a common shingle are compared. Ids are taken to be unique.
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY place = 0 OR place + 4 <= n_words
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), pairs AS (
    SELECT one.doc_id AS one_id, other.doc_id AS other_id, count(*) AS common
    FROM shingles AS one JOIN shingles AS other USING (shingle)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one_id, other_id
    FROM pairs
    JOIN sizes AS one ON one.doc_id = one_id
    JOIN sizes AS other ON other.doc_id = other_id
    WHERE 100 * common >= 85 * (one.n_shingles + other.n_shingles - common)
), reached AS (
    SELECT doc_id, doc_id AS reached_id FROM documents
    UNION
    SELECT doc_id, other_id FROM reached JOIN links ON one_id = reached_id
)
SELECT doc_id, n_shingles, min(reached_id) AS component_id
FROM sizes JOIN reached USING (doc_id)
GROUP BY ALL
