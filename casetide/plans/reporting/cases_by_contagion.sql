SELECT tipo_contagio, count(*) AS count FROM {{clean_cases}} GROUP BY ALL
