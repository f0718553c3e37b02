SELECT *, row_number() OVER (ORDER BY count DESC, departamento)::INTEGER AS row_no
FROM {{cases_by_department}}
QUALIFY row_no <= 15
