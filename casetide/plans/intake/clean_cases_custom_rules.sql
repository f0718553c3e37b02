-- Rewrites the list into spellings that the default rules accept, then cleans it by those rules.
WITH repaired AS (
    SELECT
        regexp_replace(
            regexp_replace(COLUMNS('^fecha_'), '(?s)^(\d{4}-\d\d-\d\d)( .*)?$', '\1T0:0:0.0'),
            '(?s)^(\d\d?)/(\d\d?)/(\d{4})( .*)?$', '\3-\2-\1T0:0:0.0'
        ),
        trim(COLUMNS(['sexo', 'estado', 'recuperado', 'fuente_tipo_contagio']), ' '),
        regexp_replace(trim(ubicacion, ' '), '(?i)^uci$', 'Hospital UCI') AS ubicacion,
        lower(trim(fuente_tipo_contagio, ' ')) = 'comunitaria' AS is_community,
        id_de_caso, departamento, departamento_nom, ciudad_municipio, ciudad_municipio_nom,
        edad, unidad_medida, pais_viajo_1_cod, pais_viajo_1_nom, tipo_recuperacion,
        per_etn_, nom_grupo_
    FROM raw_cases
)
SELECT * EXCLUDE (is_community)
    REPLACE (CASE WHEN is_community THEN 'Comunitaria' ELSE tipo_contagio END AS tipo_contagio)
FROM (WITH raw_cases AS (FROM repaired) FROM {{clean_cases}})
