SELECT departamento_nom, count(*) AS count
FROM {{case_events}}
WHERE arrived_at >= TIMESTAMP '2022-07-03 00:00:00'
GROUP BY ALL
