WITH places AS (
    SELECT
        departamento, ciudad_municipio, ciudad_municipio_nom, count(*) AS cases,
        repeat('0', 2 - length(departamento)) || departamento AS full_department,
        repeat('0', 5 - length(ciudad_municipio)) || ciudad_municipio AS full_municipality
    FROM raw_cases
    GROUP BY ALL
)
SELECT
    departamento,
    ciudad_municipio,
    ciudad_municipio_nom,
    cod_municipio,
    CASE
        WHEN ciudad_municipio IS NULL THEN 'no_code'
        WHEN cod_municipio IS NULL THEN 'unknown_code'
        WHEN full_department IS DISTINCT FROM cod_departamento THEN 'wrong_department'
        WHEN ciudad_municipio_nom IS DISTINCT FROM nom_municipio THEN 'name_differs'
        WHEN length(departamento) < 2 OR length(ciudad_municipio) < 5 THEN 'zero_lost'
        ELSE 'ok'
    END AS verdict,
    cases
FROM places LEFT JOIN municipalities ON full_municipality = cod_municipio
