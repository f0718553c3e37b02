SELECT * REPLACE (
    CASE
        WHEN lower(sexo) IN ('f', 'femenino') THEN 'F'
        WHEN lower(sexo) IN ('m', 'masculino') THEN 'M'
        ELSE 'Desconocido'
    END AS sexo
)
FROM {{rename_columns}}
