-- Every window of 20 words is compared with all others. Ids are taken to be unique.
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS run
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), judged AS (
    SELECT doc_id, place, word, place + 20 <= n_words AND row_number() OVER alike > 1 AS is_repeat
    FROM windows
    WINDOW alike AS (PARTITION BY run ORDER BY doc_id, place)
), covered AS (
    SELECT *, bool_or(is_repeat) OVER behind AS is_removed
    FROM judged
    WINDOW behind AS (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING)
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(*) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), ''))
        AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
