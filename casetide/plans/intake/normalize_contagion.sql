SELECT * REPLACE (
    CASE lower(tipo_contagio)
        WHEN 'relacionado' THEN 'Relacionado' WHEN 'importado' THEN 'Importado'
        WHEN 'en estudio' THEN 'En Estudio' ELSE 'Desconocido'
    END AS tipo_contagio
)
FROM {{rename_columns}}
