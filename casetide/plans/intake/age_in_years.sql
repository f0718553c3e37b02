SELECT
    * EXCLUDE (edad, unidad_medida),
    edad::DOUBLE / CASE unidad_medida WHEN 2 THEN 12 WHEN 3 THEN 365 ELSE 1 END AS edad_anios
FROM {{rename_columns}}
