WITH imported AS (
    SELECT *, repeat('0', 3 - length(pais_viajo_1_cod)) || pais_viajo_1_cod AS country_code
    FROM {{clean_cases}}
    WHERE tipo_contagio = 'Importado'
),
named AS (
    SELECT *, count(pais_viajo_1_nom) OVER (PARTITION BY country_code, pais_viajo_1_nom) AS uses
    FROM imported
)
SELECT
    country_code,
    first(pais_viajo_1_nom ORDER BY uses DESC, pais_viajo_1_nom) AS country_name,
    count(*) AS cases,
    min(fecha_reporte) AS first_report,
    max(fecha_reporte) AS last_report,
    count(DISTINCT departamento) AS departments,
    first(departamento ORDER BY fecha_reporte, departamento) AS first_department
FROM named
GROUP BY country_code
