WITH dates AS (SELECT departamento, COLUMNS('^fecha_') FROM {{clean_cases}})
SELECT
    departamento,
    flow_day,
    count(*) FILTER (flow = 'fecha_inicio_sintomas') AS onsets,
    count(*) FILTER (flow = 'fecha_notificacion') AS notifications,
    count(*) FILTER (flow = 'fecha_diagnostico') AS diagnoses,
    count(*) FILTER (flow = 'fecha_reporte') AS reports,
    count(*) FILTER (flow = 'fecha_recuperado') AS recoveries,
    count(*) FILTER (flow = 'fecha_muerte') AS deaths
FROM (UNPIVOT dates ON COLUMNS('^fecha_') INTO NAME flow VALUE flow_day)
GROUP BY ALL
