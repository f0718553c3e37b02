WITH delays AS (
    SELECT
        departamento,
        report_month,
        fecha_notificacion - fecha_inicio_sintomas AS onset_to_notice,
        fecha_diagnostico - fecha_notificacion AS notice_to_diagnosis,
        fecha_reporte - fecha_diagnostico AS diagnosis_to_report,
        fecha_reporte - fecha_inicio_sintomas AS onset_to_report
    FROM {{described_cases}}
),
sorted AS (
    SELECT
        departamento, report_month, stage, count(*) AS cases, avg(days) AS mean_days,
        list(days::INTEGER ORDER BY days) AS ascending
    FROM (UNPIVOT delays ON COLUMNS('_to_') INTO NAME stage VALUE days)
    WHERE days >= 0
    GROUP BY ALL
)
SELECT
    * EXCLUDE (ascending),
    ascending[(cases * 50 + 99) // 100] AS p50_days,
    ascending[(cases * 90 + 99) // 100] AS p90_days,
    ascending[(cases * 99 + 99) // 100] AS p99_days
FROM sorted
