WITH changes AS (
    FROM {{case_versions}}
    QUALIFY [estado, ubicacion, recuperado] IS DISTINCT FROM
        lag([estado, ubicacion, recuperado]) OVER (PARTITION BY id_de_caso ORDER BY version_no)
)
SELECT
    id_de_caso,
    row_number() OVER in_order::INTEGER AS period_no,
    estado,
    ubicacion,
    recuperado,
    exported_at AS valid_from,
    lead(exported_at) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY id_de_caso ORDER BY version_no)
