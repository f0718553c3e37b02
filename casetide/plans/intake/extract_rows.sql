-- The raw cases in the archived extracts, with the file and line of each.
WITH records AS (
    SELECT *, [
        try_cast(regexp_extract(field, '^[+-]?\d+$') AS INTEGER) FOR field IN fields
    ] AS integers
    FROM {{split_lines}}
    WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
)
SELECT
    exported_at, file_id, line_no,
    fields[1] AS fecha_reporte_web, fields[2] AS id_de_caso, fields[3] AS fecha_de_notificaci_n,
    fields[4] AS departamento, fields[5] AS departamento_nom, fields[6] AS ciudad_municipio,
    fields[7] AS ciudad_municipio_nom, integers[8] AS edad, integers[9] AS unidad_medida,
    fields[10] AS sexo, fields[11] AS fuente_tipo_contagio, fields[12] AS ubicacion,
    fields[13] AS estado, fields[14] AS pais_viajo_1_cod, fields[15] AS pais_viajo_1_nom,
    fields[16] AS recuperado, fields[17] AS fecha_inicio_sintomas, fields[18] AS fecha_muerte,
    fields[19] AS fecha_diagnostico, fields[20] AS fecha_recuperado,
    fields[21] AS tipo_recuperacion, integers[22] AS per_etn_, fields[23] AS nom_grupo_
FROM records
