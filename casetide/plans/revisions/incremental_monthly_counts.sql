WITH editions AS (
    SELECT
        exported_at AS edition,
        lag(exported_at, 1, '-infinity') OVER (ORDER BY exported_at) AS previous
    FROM (SELECT DISTINCT exported_at FROM case_file_lines)
),
spans AS MATERIALIZED (
    SELECT
        year(fecha_reporte)::INTEGER AS anio,
        month(fecha_reporte)::INTEGER AS mes,
        recuperado = 'Fallecido' AS died,
        coalesce(exported_at, '-infinity') AS since,
        lead(exported_at, 1, 'infinity') OVER (PARTITION BY id_de_caso ORDER BY version_no) AS till
    FROM {{case_versions}}
),
seen AS (
    SELECT *, edition < till AS is_current, since <= previous AS was_current
    FROM editions JOIN spans ON since <= edition AND previous < till
)
SELECT
    edition AS exported_at,
    anio,
    mes,
    count(*) FILTER (is_current) AS cases,
    count(*) FILTER (is_current AND died) AS deaths,
    cases - count(*) FILTER (was_current) AS case_change,
    deaths - count(*) FILTER (was_current AND died) AS death_change
FROM seen
WHERE is_current OR was_current
GROUP BY edition, anio, mes
