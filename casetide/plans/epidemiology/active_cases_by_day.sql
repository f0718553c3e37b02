WITH spells AS MATERIALIZED (
    SELECT
        departamento, ubicacion, fecha_reporte AS opens,
        least(fecha_recuperado, fecha_muerte, 'infinity'::DATE) AS ends
    FROM {{clean_cases}}
)
SELECT
    grid.departamento,
    report_day AS census_day,
    count(opens) AS active_cases,
    count(*) FILTER (ubicacion = 'Hospital') AS in_hospital,
    count(*) FILTER (ubicacion = 'UCI') AS in_intensive_care
FROM {{department_days}} grid
LEFT JOIN spells
    ON spells.departamento = grid.departamento AND opens <= report_day AND report_day < ends
GROUP BY ALL
