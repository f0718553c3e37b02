WITH sent AS (SELECT departamento_nom, count(*) AS streamed FROM raw_cases GROUP BY ALL)
SELECT departamento_nom, streamed, coalesce(count, 0) AS cleaned, streamed - cleaned AS dropped
FROM sent LEFT JOIN {{cases_by_department}} ON departamento = departamento_nom
