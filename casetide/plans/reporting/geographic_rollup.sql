WITH areas AS (
    SELECT
        ['municipality', 'department', NULL, 'country'][grouping(departamento, municipio) + 1]
            AS area_level,
        departamento,
        municipio,
        count(*) AS cases,
        count(*) FILTER (died) AS deaths,
        avg(edad_anios) AS mean_age
    FROM {{described_cases}}
    GROUP BY ROLLUP (departamento, municipio)
)
SELECT *, cases / CASE area_level
    WHEN 'municipality' THEN max(cases) OVER (PARTITION BY departamento)
    WHEN 'department' THEN max(cases) OVER ()
END AS share_of_parent
FROM areas
