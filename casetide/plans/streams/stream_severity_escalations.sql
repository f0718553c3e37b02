WITH graded AS (
    SELECT *, list_position(['Leve', 'Moderado', 'Grave', 'Fallecido'], severity) AS grade
    FROM {{described_events}}
    WHERE id_de_caso IS NOT NULL AND severity <> 'N/A'
)
SELECT
    topic_partition,
    topic_offset,
    id_de_caso,
    departamento_nom,
    arrived_at,
    arg_max(severity, grade) OVER earlier AS previous_worst,
    severity AS new_severity
FROM graded
WINDOW earlier AS (
    PARTITION BY id_de_caso ORDER BY arrival_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY grade > max(grade) OVER earlier
