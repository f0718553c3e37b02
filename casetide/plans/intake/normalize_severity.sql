SELECT * REPLACE (
    CASE lower(estado)
        WHEN 'leve' THEN 'Leve' WHEN 'moderado' THEN 'Moderado'
        WHEN 'grave' THEN 'Grave' WHEN 'fallecido' THEN 'Fallecido' ELSE 'N/A'
    END AS estado
)
FROM {{rename_columns}}
