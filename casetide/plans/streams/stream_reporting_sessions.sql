WITH marked AS (
    SELECT *, coalesce(
        arrived_at > lag(arrived_at) OVER in_order + INTERVAL 10 MINUTE, true
    ) AS opens
    FROM {{described_events}}
    WHERE departamento_nom IS NOT NULL
    WINDOW in_order AS (PARTITION BY departamento_nom ORDER BY arrival_no)
),
numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY departamento_nom ORDER BY arrival_no) AS run
    FROM marked
)
SELECT
    departamento_nom,
    min(arrived_at) AS first_arrival,
    max(arrived_at) AS last_arrival,
    count(*) AS messages,
    count(*) FILTER (severity IN ('Grave', 'Fallecido')) AS severe_messages
FROM numbered
GROUP BY departamento_nom, run
