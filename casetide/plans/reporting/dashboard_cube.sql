SELECT
    report_month, departamento, sexo, recuperado, tipo_contagio,
    count(*) AS cases,
    count(DISTINCT id_de_caso) AS distinct_ids,
    avg(edad_anios) AS mean_age
FROM {{described_cases}}
GROUP BY CUBE (report_month, departamento, sexo, recuperado, tipo_contagio)
HAVING count(*) > 0
