WITH ranked AS (
    SELECT
        departamento,
        report_month,
        row_number() OVER (same_month ORDER BY count(*) DESC, municipio)::INTEGER AS row_no,
        municipio,
        count(*) AS cases,
        count(*) / sum(count(*)) OVER same_month AS share
    FROM {{described_cases}}
    GROUP BY departamento, report_month, municipio
    WINDOW same_month AS (PARTITION BY departamento, report_month)
)
SELECT now.*, earlier.row_no AS previous_row_no
FROM ranked now
LEFT JOIN ranked earlier
    ON earlier.departamento = now.departamento AND earlier.municipio = now.municipio
    AND earlier.report_month = now.report_month - INTERVAL 1 MONTH
WHERE now.row_no <= 3
