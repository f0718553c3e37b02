SELECT * EXCLUDE (exported_at, file_id, line_no) FROM {{extract_rows}}
