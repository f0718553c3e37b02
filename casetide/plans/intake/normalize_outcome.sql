SELECT * REPLACE (
    CASE lower(recuperado)
        WHEN 'activo' THEN 'Activo' WHEN 'fallecido' THEN 'Fallecido'
        WHEN 'recuperado' THEN 'Recuperado' ELSE 'N/A'
    END AS recuperado
)
FROM {{rename_columns}}
