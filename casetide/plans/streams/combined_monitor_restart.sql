SELECT 'severity' AS monitor, window_start, estado AS label, count
FROM {{windowed_severity_monitor}}
UNION ALL
SELECT 'department', NULL, departamento_nom, count FROM {{department_monitor}}
