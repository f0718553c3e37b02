WITH spells AS (
    SELECT
        age_band,
        fecha_muerte IS NOT NULL AS is_death,
        fecha_muerte IS NULL AND fecha_recuperado IS NOT NULL AS is_recovery,
        (coalesce(fecha_muerte, fecha_recuperado, max(fecha_reporte) OVER ())
            - fecha_inicio_sintomas)::INTEGER AS duration_days
    FROM {{described_cases}}
),
life_table AS (
    SELECT
        age_band,
        duration_days,
        sum(count(*)) OVER (PARTITION BY age_band ORDER BY duration_days DESC)::BIGINT AS at_risk,
        count(*) FILTER (is_death) AS deaths,
        count(*) FILTER (is_recovery) AS recoveries
    FROM spells
    WHERE duration_days >= 0
    GROUP BY age_band, duration_days
),
survival AS (
    SELECT
        *,
        product(1 - (deaths + recoveries) / at_risk) OVER days AS still_open,
        coalesce(product(1 - (deaths + recoveries) / at_risk) OVER (
            days ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), 1) AS open_before
    FROM life_table
    WHERE deaths + recoveries > 0
    WINDOW days AS (PARTITION BY age_band ORDER BY duration_days)
)
SELECT
    * EXCLUDE (open_before),
    sum(open_before * deaths / at_risk) OVER days AS died_by,
    sum(open_before * recoveries / at_risk) OVER days AS recovered_by
FROM survival
WINDOW days AS (PARTITION BY age_band ORDER BY duration_days)
