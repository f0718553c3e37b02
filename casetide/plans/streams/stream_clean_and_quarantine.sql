WITH raw_cases AS MATERIALIZED (
    SELECT
        * EXCLUDE (arrived_at) RENAME (cod_etnia AS per_etn_, grupo_etnico AS nom_grupo_),
        NULL AS departamento
    FROM {{case_events}}
),
verdicts AS (
    SELECT topic_partition, topic_offset, CASE
        WHEN is_empty THEN 'empty'
        WHEN reported_at IS NULL THEN 'bad_report_date'
        WHEN departamento_nom IS NULL OR ciudad_municipio_nom IS NULL THEN 'no_place'
        WHEN edad IS NULL THEN 'no_age'
        ELSE 'clean'
    END AS verdict
    FROM {{described_events}}
)
SELECT * EXCLUDE (cod_departamento)
FROM verdicts LEFT JOIN {{clean_cases}} USING (topic_partition, topic_offset)
