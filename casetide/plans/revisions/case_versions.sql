-- Every version of every case, numbered from 1. The listed version has no file.
SELECT
    *,
    row_number() OVER (
        PARTITION BY id_de_caso ORDER BY exported_at NULLS FIRST, file_id, line_no
    ) AS version_no
FROM (
    SELECT * EXCLUDE (entries) FROM {{deduplicate_cases}}
    UNION ALL BY NAME
    FROM {{clean_extracts}} WHERE id_de_caso IS NOT NULL
)
