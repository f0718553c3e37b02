WITH series AS MATERIALIZED (FROM {{department_days}}),
weights AS (
    SELECT s::INTEGER AS s, s * exp(-s / 2.5) / sum(s * exp(-s / 2.5)) OVER () AS weight
    FROM generate_series(1, 14) lags(s)
),
pressures AS (
    SELECT departamento, report_day + s AS report_day, sum(weight * cases) AS pressure
    FROM (SELECT *, unnest(generate_series(1, 14))::INTEGER AS s FROM series) JOIN weights USING (s)
    GROUP BY 1, 2
),
weekly AS (
    SELECT
        departamento,
        report_day,
        sum(cases) OVER last_week::BIGINT AS cases_7d,
        sum(coalesce(pressure, 0)) OVER last_week AS pressure_7d
    FROM series LEFT JOIN pressures USING (departamento, report_day)
    WINDOW last_week AS (PARTITION BY departamento ORDER BY report_day ROWS 6 PRECEDING)
)
SELECT *, (1 + cases_7d) / (0.2 + pressure_7d) AS r_mean, r_mean / sqrt(1 + cases_7d) AS r_sd
FROM weekly
WHERE cases_7d > 0
