WITH pyramid AS (
    SELECT
        age_band,
        sexo,
        count(*) AS cases,
        count(*) / sum(count(*)) OVER () AS share,
        count(*) FILTER (died) AS deaths,
        count(*) FILTER (closed) AS closed_cases,
        nullif(closed_cases, 0)::DOUBLE AS n,
        deaths / n AS fatality,
        fatality + 1.96 ^ 2 / (2 * n) AS centre,
        1.96 * sqrt(fatality * (1 - fatality) / n + 1.96 ^ 2 / (4 * n * n)) AS margin
    FROM {{described_cases}}
    GROUP BY age_band, sexo
)
SELECT
    * EXCLUDE (n, centre, margin),
    CASE WHEN fatality = 0 THEN 0 ELSE (centre - margin) / (1 + 1.96 ^ 2 / n) END AS fatality_low,
    (centre + margin) / (1 + 1.96 ^ 2 / n) AS fatality_high
FROM pyramid
