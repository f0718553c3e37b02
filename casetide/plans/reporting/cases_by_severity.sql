SELECT
    estado,
    count(*) AS count,
    row_number() OVER (ORDER BY count(*) DESC, estado)::INTEGER AS row_no
FROM {{clean_cases}}
GROUP BY estado
