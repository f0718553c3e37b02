WITH usable AS MATERIALIZED (
    SELECT
        departamento,
        fecha_inicio_sintomas AS onset_day,
        fecha_reporte - fecha_inicio_sintomas AS delay,
        max(fecha_reporte) OVER () - fecha_inicio_sintomas AS days_ago
    FROM {{clean_cases}}
    QUALIFY delay BETWEEN 0 AND 28
),
recent AS (
    SELECT departamento, onset_day, days_ago, count(*) AS observed
    FROM usable
    WHERE days_ago < 28
    GROUP BY ALL
)
SELECT
    recent.departamento,
    recent.onset_day,
    observed,
    avg((mature.delay <= recent.days_ago)::INTEGER) AS completeness,
    observed / nullif(completeness, 0) AS nowcast
FROM recent
LEFT JOIN usable mature ON mature.departamento = recent.departamento AND mature.days_ago >= 28
GROUP BY 1, 2, 3
