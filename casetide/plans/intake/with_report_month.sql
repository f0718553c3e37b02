SELECT *, year(fecha_reporte)::INTEGER AS anio, month(fecha_reporte)::INTEGER AS mes
FROM {{clean_cases}}
