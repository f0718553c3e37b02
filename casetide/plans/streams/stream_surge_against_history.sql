WITH daily AS (
    SELECT arrived_at::DATE AS arrival_day, departamento_nom, count(*) AS messages
    FROM {{case_events}}
    WHERE departamento_nom IS NOT NULL
    GROUP BY ALL
),
history AS (SELECT departamento, count / sum(count) OVER () AS share FROM {{cases_by_department}}),
compared AS (
    SELECT
        daily.*,
        coalesce(share, 0) AS history_share,
        coalesce(share, 0) * sum(messages) OVER (PARTITION BY arrival_day) AS expected
    FROM daily LEFT JOIN history ON departamento = departamento_nom
)
SELECT
    *,
    messages / nullif(expected, 0) AS ratio,
    coalesce(messages >= 10 AND round(ratio, 9) > 2, false) AS surge
FROM compared
