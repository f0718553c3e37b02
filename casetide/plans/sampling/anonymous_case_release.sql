WITH cases AS (
    SELECT
        departamento,
        municipio,
        date_trunc('month', fecha_reporte)::DATE AS report_month,
        sexo,
        least(greatest(floor(edad_anios / 10) * 10, 0), 80)::INTEGER AS age_band,
        recuperado
    FROM {{deduplicate_cases}}
),
by_municipality AS (
    SELECT *, count(*) OVER (PARTITION BY departamento, municipio, report_month, sexo, age_band) AS k
    FROM cases
),
by_department AS (
    SELECT * REPLACE (
        NULL AS municipio,
        count(*) OVER (PARTITION BY departamento, report_month, sexo, age_band) AS k
    )
    FROM (FROM by_municipality WHERE k < 5)
),
by_country AS (
    SELECT * REPLACE (
        NULL AS departamento, count(*) OVER (PARTITION BY report_month, sexo, age_band) AS k
    )
    FROM (FROM by_department WHERE k < 5)
)
SELECT * EXCLUDE (k)
FROM (FROM by_municipality UNION ALL FROM by_department UNION ALL FROM by_country)
WHERE k >= 5
