WITH labels AS (
    SELECT
        departamento AS cases_by_dept,
        sexo AS cases_by_sex,
        recuperado AS cases_by_status,
        tipo_contagio AS cases_by_contagion,
        strftime(fecha_reporte, '%Y-%m') AS cases_by_month
    FROM {{clean_cases}}
),
counts AS (
    SELECT report, label, count(*) AS count
    FROM (UNPIVOT labels ON COLUMNS(*) INTO NAME report VALUE label)
    GROUP BY ALL
)
SELECT *, row_number() OVER (
    PARTITION BY report ORDER BY CASE WHEN report <> 'cases_by_month' THEN count END DESC, label
)::INTEGER AS row_no
FROM counts
QUALIFY report <> 'cases_by_dept' OR row_no <= 15
