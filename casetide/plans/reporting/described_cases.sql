-- Clean cases with the derived columns by which the analyses group them.
SELECT
    *,
    date_trunc('month', fecha_reporte)::DATE AS report_month,
    date_trunc('week', fecha_reporte)::DATE AS week_start,
    least(greatest(floor(edad_anios / 10) * 10, 0), 80)::INTEGER AS age_band,
    recuperado = 'Fallecido' AS died,
    recuperado IN ('Fallecido', 'Recuperado') AS closed
FROM {{clean_cases}}
