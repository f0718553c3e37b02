SELECT
    try_cast(regexp_extract(
        regexp_replace(COLUMNS('^fecha_'), '^0000', ''),
        '^(\d{4}-\d{1,2}-\d{1,2})T([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d\.0*\d{1,3}(\D|$)', 1
    ) AS DATE),
    COLUMNS(lambda name: name NOT LIKE 'fecha_%')
FROM {{rename_columns}}
