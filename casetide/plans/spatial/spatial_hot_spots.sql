WITH areas AS (
    SELECT cod_municipio, sum(residents) AS people FROM census_counts GROUP BY 1 HAVING people > 0
),
counts AS (
    SELECT ciudad_municipio AS cod_municipio, report_month, count(*) AS cases
    FROM {{described_cases}}
    GROUP BY ALL
),
rates AS MATERIALIZED (
    SELECT cod_municipio, report_month, 1e5 * coalesce(cases, 0) / people AS incidence
    FROM (
        SELECT *, unnest((SELECT list(DISTINCT report_month) FROM counts)) AS report_month
        FROM areas
    )
    LEFT JOIN counts USING (cod_municipio, report_month)
),
members AS (
    SELECT cod_municipio, cod_vecino FROM municipality_borders
    UNION
    SELECT cod_municipio, cod_municipio FROM areas
),
nearby AS (
    SELECT members.cod_municipio, report_month, count(*) AS k, sum(incidence) AS total
    FROM members JOIN rates ON rates.cod_municipio = cod_vecino
    GROUP BY ALL
),
national AS (
    SELECT report_month, count(*) AS n, avg(incidence) AS m, stddev_pop(incidence) AS s
    FROM rates
    GROUP BY ALL
)
SELECT
    cod_municipio,
    report_month,
    incidence,
    k::INTEGER AS neighbourhood_size,
    CASE WHEN s > 0 AND k < n THEN (total - k * m) / (s * sqrt(k * (n - k) / (n - 1))) END
        AS hot_spot_z
FROM rates JOIN nearby USING (cod_municipio, report_month) JOIN national USING (report_month)
