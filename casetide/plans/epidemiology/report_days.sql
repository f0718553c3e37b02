-- Every day from the first to the last report.
SELECT unnest(generate_series(min(fecha_reporte), max(fecha_reporte), INTERVAL 1 DAY))::DATE AS day
FROM {{clean_cases}}
