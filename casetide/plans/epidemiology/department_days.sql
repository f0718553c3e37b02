-- The cases of every department on every day of the reporting period.
WITH counts AS (
    SELECT departamento, fecha_reporte AS report_day, count(*) AS reported
    FROM {{clean_cases}}
    GROUP BY ALL
),
grid AS (
    SELECT departamento, unnest((SELECT list(day) FROM {{report_days}})) AS report_day
    FROM (SELECT DISTINCT departamento FROM counts)
)
SELECT departamento, report_day, coalesce(reported, 0) AS cases
FROM grid LEFT JOIN counts USING (departamento, report_day)
