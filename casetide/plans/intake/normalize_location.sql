SELECT * REPLACE (
    CASE lower(ubicacion)
        WHEN 'casa' THEN 'Casa' WHEN 'hospital' THEN 'Hospital'
        WHEN 'hospital uci' THEN 'UCI' WHEN 'fallecido' THEN 'Fallecido' ELSE 'N/A'
    END AS ubicacion
)
FROM {{rename_columns}}
