SELECT count(*) AS rows_in FROM raw_cases
