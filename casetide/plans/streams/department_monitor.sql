SELECT
    departamento_nom,
    count(*) AS count,
    row_number() OVER (ORDER BY count(*) DESC, departamento_nom NULLS LAST)::INTEGER AS row_no
FROM {{case_events}}
GROUP BY departamento_nom
