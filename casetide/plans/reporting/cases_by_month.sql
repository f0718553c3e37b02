SELECT anio, mes, count(*) AS count FROM {{with_report_month}} GROUP BY ALL
