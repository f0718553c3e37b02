WITH weeks AS (SELECT DISTINCT date_trunc('week', day)::DATE AS week_start FROM {{report_days}}),
grid AS (
    SELECT cod_municipio, unnest((SELECT list(week_start) FROM weeks)) AS week_start
    FROM municipalities
),
counts AS (
    SELECT ciudad_municipio AS cod_municipio, week_start, count(*) AS reported
    FROM {{described_cases}}
    GROUP BY ALL
),
people AS (SELECT cod_municipio, sum(residents)::BIGINT AS residents FROM census_counts GROUP BY 1)
SELECT
    cod_municipio,
    week_start,
    coalesce(reported, 0) AS cases,
    residents,
    CASE WHEN residents > 0 THEN 1e5 * cases / residents END AS incidence_7d,
    CASE WHEN residents > 0 THEN 1e5 * sum(cases) OVER fortnight / residents END AS incidence_14d
FROM grid
LEFT JOIN counts USING (cod_municipio, week_start)
LEFT JOIN people USING (cod_municipio)
WINDOW fortnight AS (PARTITION BY cod_municipio ORDER BY week_start ROWS 1 PRECEDING)
