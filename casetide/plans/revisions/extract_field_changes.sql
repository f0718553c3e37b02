WITH texts AS (
    SELECT
        id_de_caso, version_no, file_id,
        COLUMNS(* EXCLUDE (id_de_caso, version_no, file_id, exported_at, line_no))::VARCHAR
    FROM {{case_versions}}
),
compared AS (
    SELECT *, lag(value) OVER (PARTITION BY id_de_caso, column_name ORDER BY version_no) AS earlier
    FROM texts UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (id_de_caso, version_no, file_id)))
    )
)
SELECT
    file_id,
    column_name,
    count(*) FILTER (earlier IS NULL) AS filled,
    count(*) FILTER (value IS NULL) AS cleared,
    count(*) FILTER (earlier <> value) AS altered
FROM compared
WHERE version_no > 1 AND earlier IS DISTINCT FROM value
GROUP BY ALL
