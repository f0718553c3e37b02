WITH counts AS (
    SELECT
        ciudad_municipio AS cod_municipio, sexo, age_band,
        count(*) AS cases, count(*) FILTER (died) AS deaths
    FROM {{described_cases}}
    GROUP BY ALL
),
strata AS (
    SELECT
        cod_departamento,
        sum(residents) AS people,
        coalesce(sum(cases), 0) AS ill,
        coalesce(sum(deaths), 0) AS dead,
        sum(sum(residents)) OVER (PARTITION BY sexo, age_band) / sum(sum(residents)) OVER ()
            AS weight
    FROM census_counts
    JOIN municipalities USING (cod_municipio)
    LEFT JOIN counts USING (cod_municipio, sexo, age_band)
    WHERE residents > 0
    GROUP BY cod_departamento, sexo, age_band
)
SELECT
    cod_departamento,
    sum(people)::BIGINT AS residents,
    sum(ill)::BIGINT AS cases,
    sum(dead)::BIGINT AS deaths,
    1e5 * sum(ill) / sum(people) AS crude_incidence,
    sum(weight * 1e5 * ill / people) AS standard_incidence,
    sum(weight * 1e5 * dead / people) AS standard_mortality
FROM strata
GROUP BY cod_departamento
