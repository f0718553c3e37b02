WITH RECURSIVE cases AS MATERIALIZED (
    SELECT departamento, fecha_reporte, fecha_inicio_sintomas AS onset FROM {{clean_cases}}
),
calendar AS (
    SELECT min(fecha_reporte) AS first_day, max(fecha_reporte) AS last_day FROM cases
),
onsets AS (
    SELECT departamento, onset, count(*) AS observed
    FROM cases JOIN calendar ON onset BETWEEN first_day AND last_day
    GROUP BY ALL
),
weights AS (
    SELECT delay, shape / sum(shape) OVER () AS weight
    FROM (SELECT range::INTEGER AS delay, delay ** 2 * exp(-delay / 1.7) AS shape FROM range(1, 15))
),
-- Each day of the calendar with the days on which its onsets can have been infected.
causes AS (
    SELECT onset, onset - delay AS infection_day, weight
    FROM weights, (
        SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS onset
        FROM calendar
    )
),
passes(pass, departamento, infection_day, infections) AS (
    SELECT 0, departamento, infection_day, 1::DOUBLE
    FROM (SELECT DISTINCT departamento FROM onsets), (SELECT DISTINCT infection_day FROM causes)
    UNION ALL
    SELECT
        pass + 1,
        departamento,
        infection_day,
        infections * sum(weight * coalesce(observed / expected, 0)) / sum(weight)
    FROM (
        SELECT *, sum(weight * infections) OVER (PARTITION BY departamento, onset) AS expected
        FROM passes JOIN causes USING (infection_day)
        WHERE pass < 20
    )
    LEFT JOIN onsets USING (departamento, onset)
    GROUP BY pass, departamento, infection_day, infections
)
SELECT departamento, infection_day, infections FROM passes WHERE pass = 20
