WITH RECURSIVE case_days AS (
    SELECT
        ciudad_municipio AS code,
        fecha_reporte AS case_day,
        lag(fecha_reporte, 1, DATE '-infinity')
            OVER (PARTITION BY ciudad_municipio ORDER BY fecha_reporte) AS quiet_since,
        bool_or(tipo_contagio = 'Importado') AS has_import
    FROM {{clean_cases}}
    WHERE ciudad_municipio IS NOT NULL
    GROUP BY ciudad_municipio, fecha_reporte
),
-- Every day on which some route, however slow, arrives in a municipality.
arrivals(code, case_day, has_import) AS (
    SELECT code, case_day, has_import FROM case_days WHERE has_import
    UNION
    SELECT onward.code, onward.case_day, onward.has_import
    FROM arrivals
    JOIN {{neighbours}} ON here = arrivals.code
    JOIN case_days AS onward ON onward.code = there
    WHERE onward.quiet_since <= arrivals.case_day AND arrivals.case_day < onward.case_day
),
reached AS (
    SELECT code, min(case_day) AS reached_on, arg_min(has_import, case_day) AS is_direct
    FROM arrivals
    GROUP BY code
),
steps AS (
    SELECT a.code, a.reached_on, first(b.code ORDER BY b.reached_on, b.code) AS source
    FROM {{neighbours}}
    JOIN reached AS a ON a.code = here
    JOIN reached AS b ON b.code = there
    WHERE NOT a.is_direct
    GROUP BY ALL
),
routes(ciudad_municipio, reached_on, reached_from, entry_code, hops) AS (
    SELECT code, reached_on, NULL::VARCHAR, code, 0 FROM reached WHERE is_direct
    UNION ALL
    SELECT code, steps.reached_on, source, entry_code, hops + 1
    FROM routes JOIN steps ON source = ciudad_municipio
)
FROM routes
