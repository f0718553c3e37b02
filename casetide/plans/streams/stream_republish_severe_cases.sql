WITH severe AS (
    SELECT
        regexp_extract(
            regexp_replace(COLUMNS('^fecha_'), '^0000', ''),
            '^(\d{4}-\d\d?-\d\d?T(?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d\.0*\d{1,3})(?:\D|$)', 1
        ),
        COLUMNS(lambda name: NOT regexp_matches(name, '^(fecha_|topic_|arrived_at)'))
    FROM {{case_events}}
    WHERE lower(estado) IN ('grave', 'fallecido')
)
SELECT
    strftime(
        try_cast(split_part(COLUMNS('^fecha_'), '.', 1) AS TIMESTAMP)
            + to_milliseconds(try_cast(split_part(COLUMNS('^fecha_'), '.', 2) AS INTEGER)),
        '%Y-%m-%dT%H:%M:%S.%g'
    ),
    COLUMNS(lambda name: name NOT LIKE 'fecha_%')
FROM severe
