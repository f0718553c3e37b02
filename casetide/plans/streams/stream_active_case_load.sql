WITH current_states AS (
    FROM {{described_events}}
    WHERE id_de_caso IS NOT NULL
    QUALIFY arrival_no = max(arrival_no) OVER (PARTITION BY id_de_caso)
)
SELECT departamento_nom, severity AS estado, count(*) AS active_cases
FROM current_states
WHERE outcome = 'Activo'
GROUP BY 1, 2
