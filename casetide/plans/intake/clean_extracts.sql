-- The clean cases in the archived extracts, with the file and line of each.
WITH raw_cases AS MATERIALIZED (FROM {{extract_rows}})
FROM {{clean_cases}}
