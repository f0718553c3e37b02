WITH counts AS (
    SELECT municipalities.cod_departamento AS code, fecha_reporte AS day, count(*) AS reported
    FROM {{clean_cases}} JOIN municipalities ON ciudad_municipio = cod_municipio
    GROUP BY ALL
),
codes AS (SELECT DISTINCT code FROM counts),
series AS MATERIALIZED (
    SELECT code, day, coalesce(reported, 0) AS cases
    FROM (SELECT code, unnest((SELECT list(day) FROM {{report_days}})) AS day FROM codes)
    LEFT JOIN counts USING (code, day)
),
shifts AS (
    SELECT
        a.code AS department_a, b.code AS department_b,
        unnest(generate_series(-21, 21))::INTEGER AS lag_days
    FROM codes a JOIN codes b ON a.code < b.code
)
SELECT
    department_a,
    department_b,
    lag_days,
    count(b.day)::INTEGER AS day_pairs,
    nullif(corr(a.cases, b.cases), 'NaN') AS correlation
FROM shifts
JOIN series a ON a.code = department_a
LEFT JOIN series b ON b.code = department_b AND b.day = a.day + lag_days
GROUP BY ALL
