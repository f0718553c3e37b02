WITH raw_cases AS MATERIALIZED (FROM {{load_case_files}})
FROM {{with_report_month}}
