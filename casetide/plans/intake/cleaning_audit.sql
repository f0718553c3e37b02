SELECT
    count(*) AS rows_in,
    count(*) - (SELECT count(*) FROM {{clean_cases}}) AS rows_dropped,
    (SELECT count(*) FROM {{clean_cases}}) AS rows_kept,
    count(*) - count(fecha_reporte_web) AS no_report_date,
    count(fecha_reporte_web) - (SELECT count(fecha_reporte) FROM {{parse_dates}})
        AS bad_report_date,
    count(*) - count(departamento_nom) AS no_department,
    count(*) - count(ciudad_municipio_nom) AS no_municipality,
    count(*) - count(edad) AS no_age
FROM raw_cases
