WITH counts AS MATERIALIZED (
    SELECT departamento, municipio, fecha_reporte, count(*) AS cases
    FROM {{clean_cases}}
    GROUP BY ALL
),
baselines AS (
    SELECT
        today.departamento, today.municipio, today.fecha_reporte, today.cases,
        avg(coalesce(earlier.cases, 0)) AS baseline_mean,
        greatest(stddev_samp(coalesce(earlier.cases, 0)), 0.5) AS baseline_sd
    FROM (SELECT *, unnest(generate_series(3, 9))::INTEGER AS days_back FROM counts) today
    LEFT JOIN counts earlier
        ON earlier.departamento = today.departamento AND earlier.municipio = today.municipio
        AND earlier.fecha_reporte = today.fecha_reporte - days_back
    GROUP BY ALL
)
SELECT *, (cases - baseline_mean) / baseline_sd AS score
FROM baselines
WHERE round(score, 9) > 3 AND fecha_reporte >= (SELECT min(fecha_reporte) + 9 FROM counts)
