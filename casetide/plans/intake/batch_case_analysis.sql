WITH raw_cases AS MATERIALIZED (FROM {{load_case_files}}),
summary AS (
    SELECT
        (SELECT count(*) FROM raw_cases) AS rows_in,
        count(*) AS total_cases,
        avg(edad_anios) AS mean_age
    FROM {{clean_cases}}
)
SELECT report, label, count::DOUBLE AS figure FROM {{case_report_set}}
UNION ALL
SELECT
    'summary',
    unnest(['rows_in', 'rows_dropped', 'total_cases', 'mean_age']),
    unnest([rows_in, rows_in - total_cases, total_cases, mean_age])
FROM summary
