SELECT count(*) AS total_cases FROM {{clean_cases}}
