-- Events with their place in arrival order, their report time and their standard labels.
WITH events AS (
    SELECT
        *,
        row_number() OVER (ORDER BY arrived_at, topic_partition, topic_offset) AS arrival_no,
        list_count([
            UNPACK(COLUMNS(* EXCLUDE (topic_partition, topic_offset, arrived_at))::VARCHAR)
        ]) = 0 AS is_empty,
        regexp_extract(
            regexp_replace(fecha_reporte_web, '^0000', ''),
            '^(\d{4}-\d\d?-\d\d?T(?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d)\.0*(\d{1,3})(?:\D|$)',
            ['seconds', 'milliseconds']
        ) AS written
    FROM {{case_events}}
)
SELECT
    * EXCLUDE (written),
    try_cast(written.seconds AS TIMESTAMP)
        + to_milliseconds(try_cast(written.milliseconds AS INTEGER)) AS reported_at,
    CASE lower(estado)
        WHEN 'leve' THEN 'Leve' WHEN 'moderado' THEN 'Moderado'
        WHEN 'grave' THEN 'Grave' WHEN 'fallecido' THEN 'Fallecido' ELSE 'N/A'
    END AS severity,
    CASE lower(ubicacion)
        WHEN 'casa' THEN 'Casa' WHEN 'hospital' THEN 'Hospital'
        WHEN 'hospital uci' THEN 'UCI' WHEN 'fallecido' THEN 'Fallecido' ELSE 'N/A'
    END AS care_place,
    CASE lower(recuperado)
        WHEN 'activo' THEN 'Activo' WHEN 'fallecido' THEN 'Fallecido'
        WHEN 'recuperado' THEN 'Recuperado' ELSE 'N/A'
    END AS outcome
FROM events
