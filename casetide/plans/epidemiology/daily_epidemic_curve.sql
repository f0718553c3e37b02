WITH curve AS (
    SELECT
        *,
        sum(cases) OVER days::BIGINT AS cumulative_cases,
        sum(cases) OVER (days ROWS 6 PRECEDING) / 7 AS mean_7d,
        sum(cases) OVER (days ROWS 6 PRECEDING)
            / nullif(sum(cases) OVER (days ROWS BETWEEN 13 PRECEDING AND 7 PRECEDING), 0)
            AS weekly_growth
    FROM {{department_days}}
    WINDOW days AS (PARTITION BY departamento ORDER BY report_day)
)
SELECT *, CASE WHEN weekly_growth > 1 THEN 7 * ln(2) / ln(weekly_growth) END AS doubling_days
FROM curve
