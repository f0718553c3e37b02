SELECT
    fecha_reporte, id_de_caso, fecha_notificacion, cod_departamento, departamento, ciudad_municipio,
    municipio, sexo, tipo_contagio, ubicacion, estado, pais_viajo_1_cod, pais_viajo_1_nom,
    recuperado, fecha_inicio_sintomas, fecha_muerte, fecha_diagnostico, fecha_recuperado,
    tipo_recuperacion, cod_etnia, grupo_etnico, edad_anios
FROM {{clean_cases}}
ORDER BY ALL DESC NULLS LAST
LIMIT 5
