SELECT avg(edad_anios) AS mean_age FROM {{clean_cases}}
