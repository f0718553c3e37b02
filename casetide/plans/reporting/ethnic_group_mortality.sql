WITH risks AS (
    SELECT *, avg(died::INTEGER) OVER (PARTITION BY departamento, sexo, age_band) AS risk
    FROM {{described_cases}}
    WHERE closed
)
SELECT
    cod_etnia,
    count(*) AS closed_cases,
    count(*) FILTER (died) AS deaths,
    sum(risk) AS expected_deaths,
    deaths / nullif(expected_deaths, 0) AS mortality_ratio
FROM risks
GROUP BY cod_etnia
