WITH streamed AS (
    SELECT id_de_caso, departamento_nom, outcome
    FROM {{described_events}}
    WHERE id_de_caso IS NOT NULL
    QUALIFY arrival_no = max(arrival_no) OVER (PARTITION BY id_de_caso)
)
SELECT
    coalesce(listed.departamento, departamento_nom) AS departamento,
    count(*) FILTER (outcome IS NULL) AS list_only,
    count(*) FILTER (recuperado IS NULL) AS topic_only,
    count(*) FILTER (recuperado = outcome) AS same_outcome,
    count(*) FILTER (recuperado <> outcome) AS other_outcome
FROM {{deduplicate_cases}} listed FULL JOIN streamed USING (id_de_caso)
GROUP BY 1
