SELECT
    * EXCLUDE (exported_at, file_id, line_no, version_no),
    CASE
        WHEN file_id IS NULL THEN 'kept'
        WHEN bool_or(file_id IS NULL) OVER same_case THEN 'updated'
        ELSE 'inserted'
    END AS merge_result,
    file_id AS last_file_id
FROM {{case_versions}}
WINDOW same_case AS (PARTITION BY id_de_caso)
QUALIFY version_no = max(version_no) OVER same_case
