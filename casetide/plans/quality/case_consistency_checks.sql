WITH checked AS (
    SELECT
        id_de_caso,
        departamento,
        fecha_reporte,
        fecha_inicio_sintomas > fecha_reporte AS onset_after_report,
        fecha_diagnostico > fecha_reporte AS diagnosis_after_report,
        fecha_muerte < fecha_inicio_sintomas AS death_before_onset,
        fecha_recuperado < fecha_inicio_sintomas AS recovery_before_onset,
        recuperado = 'Fallecido' AND fecha_muerte IS NULL AS death_without_date,
        recuperado = 'Recuperado' AND fecha_recuperado IS NULL AS recovery_without_date,
        (estado = 'Fallecido') <> (recuperado = 'Fallecido') AS death_labels_disagree,
        edad_anios < 0 OR edad_anios > 120 AS age_out_of_range
    FROM {{clean_cases}}
)
SELECT id_de_caso, departamento, fecha_reporte, broken_rule
FROM (
    UNPIVOT checked ON COLUMNS(* EXCLUDE (id_de_caso, departamento, fecha_reporte))
    INTO NAME broken_rule VALUE is_broken
)
WHERE is_broken
