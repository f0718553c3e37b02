WITH listed AS MATERIALIZED (SELECT id_de_caso, departamento FROM {{deduplicate_cases}}),
cases AS (
    SELECT departamento, true AS is_listed FROM listed
    UNION ALL
    SELECT arg_min(departamento_nom, arrival_no), false
    FROM {{described_events}} ANTI JOIN listed USING (id_de_caso)
    WHERE id_de_caso IS NOT NULL AND departamento_nom IS NOT NULL
    GROUP BY id_de_caso
)
SELECT
    departamento,
    count(*) FILTER (is_listed) AS listed_cases,
    count(*) FILTER (NOT is_listed) AS new_cases,
    count(*) AS total_cases
FROM cases
GROUP BY ALL
