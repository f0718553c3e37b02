WITH labels AS (
    SELECT
        'list' AS origin, count(*) OVER () AS total,
        sexo, estado, recuperado, fuente_tipo_contagio, ubicacion
    FROM raw_cases
    UNION ALL
    SELECT 'topic', count(*) OVER (), sexo, estado, recuperado, fuente_tipo_contagio, ubicacion
    FROM {{case_events}}
),
known(column_name, spellings) AS (
    VALUES
        ('sexo', ['f', 'femenino', 'm', 'masculino']),
        ('estado', ['leve', 'moderado', 'grave', 'fallecido']),
        ('recuperado', ['activo', 'fallecido', 'recuperado']),
        ('fuente_tipo_contagio', ['relacionado', 'importado', 'en estudio']),
        ('ubicacion', ['casa', 'hospital', 'hospital uci', 'fallecido'])
)
SELECT
    origin,
    column_name,
    raw_value,
    count(*) AS occurrences,
    count(*) / max(total) AS share,
    bool_or(list_contains(spellings, lower(trim(raw_value, ' ')))) AS fixed_by_trim
FROM (UNPIVOT labels ON COLUMNS(* EXCLUDE (origin, total)) INTO NAME column_name VALUE raw_value)
JOIN known USING (column_name)
WHERE NOT list_contains(spellings, lower(raw_value))
GROUP BY ALL
