SELECT
    id_de_caso,
    reported_at,
    departamento_nom,
    ciudad_municipio_nom,
    severity AS estado,
    care_place AS ubicacion,
    outcome AS recuperado,
    min(arrived_at) OVER same_case AS first_arrival,
    count(*) OVER same_case AS reports
FROM {{described_events}}
WHERE id_de_caso IS NOT NULL AND reported_at IS NOT NULL
WINDOW same_case AS (PARTITION BY id_de_caso)
QUALIFY row_number() OVER (same_case ORDER BY reported_at DESC, arrival_no DESC) = 1
