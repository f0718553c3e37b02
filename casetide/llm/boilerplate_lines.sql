-- Lines are compared as text, without their padding. Ids are taken to be unique.
WITH pages AS (
    SELECT doc_id, source, md5(coalesce(text, '')) AS page,
        string_split(nullif(text, ''), chr(10)) AS lines
    FROM documents
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (
        SELECT doc_id, source, page, unnest(lines) AS line, unnest(range(len(lines))) AS place,
            count(DISTINCT page) OVER (PARTITION BY source) AS site_pages
        FROM pages
    )
), counted AS (
    SELECT *, count(DISTINCT page) OVER (PARTITION BY source, content) AS holders FROM lines
), judged AS (
    SELECT doc_id, place, line,
        content <> '' AND holders >= 3 AND holders / site_pages > 0.01 AS is_removed
    FROM counted
)
SELECT
    doc_id,
    count(line) AS n_lines,
    count(*) FILTER (is_removed) AS n_removed,
    coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_removed), '') AS text
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
