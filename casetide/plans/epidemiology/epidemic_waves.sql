WITH weekly AS (
    SELECT departamento, week_start, count(*) AS reported, count(*) FILTER (died) AS dead
    FROM {{described_cases}}
    GROUP BY ALL
),
high AS (
    FROM weekly
    QUALIFY reported > sum(reported) OVER (PARTITION BY departamento)
        / ((max(week_start) OVER () - min(week_start) OVER ()) / 7 + 1)
),
opened AS (
    SELECT *, lag(week_start) OVER weeks IS DISTINCT FROM week_start - 7 AS opens
    FROM high
    WINDOW weeks AS (PARTITION BY departamento ORDER BY week_start)
),
runs AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY departamento ORDER BY week_start) AS run
    FROM opened
)
SELECT
    departamento,
    row_number() OVER (PARTITION BY departamento ORDER BY run)::INTEGER AS wave_no,
    min(week_start) AS first_week,
    max(week_start) AS last_week,
    first(week_start ORDER BY reported DESC, week_start) AS peak_week,
    max(reported) AS peak_cases,
    sum(reported)::BIGINT AS cases,
    sum(dead)::BIGINT AS deaths
FROM runs
GROUP BY departamento, run
HAVING count(*) >= 3
