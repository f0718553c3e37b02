WITH delivered AS (
    SELECT 'list' AS origin, COLUMNS('^fecha_') FROM raw_cases
    UNION ALL BY NAME
    SELECT 'topic' AS origin, COLUMNS('^fecha_') FROM {{case_events}}
),
candidates AS (
    SELECT
        *,
        regexp_extract(
            written,
            '^(\d{4}-\d{1,2}-\d{1,2})T([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d\.0*\d{1,3}(\D|$)', 1
        ) AS standard_day,
        regexp_replace(
            regexp_extract(written, '^(\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4})( |$)', 1),
            '(\d+)/(\d+)/(\d+)', '\3-\2-\1'
        ) AS lenient_day
    FROM (UNPIVOT delivered ON COLUMNS('^fecha_') INTO NAME column_name VALUE written)
)
SELECT
    origin,
    column_name,
    regexp_replace(regexp_replace(written, '\d', '9', 'g'), '\pL{2,}', 'a', 'g') AS shape,
    min(written) AS example,
    count(*) AS occurrences,
    count(*) FILTER (year(try_cast(lenient_day AS DATE)) > 0) AS recoverable
FROM candidates
WHERE (year(try_cast(standard_day AS DATE)) > 0) IS NOT TRUE
GROUP BY ALL
