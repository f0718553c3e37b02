WITH RECURSIVE entries AS (
    SELECT DISTINCT
        id_de_caso, ciudad_municipio, sexo, edad_anios,
        fecha_inicio_sintomas, fecha_notificacion, fecha_diagnostico
    FROM {{clean_cases}}
),
links AS (
    SELECT a.id_de_caso AS one, b.id_de_caso AS other
    FROM entries AS a JOIN entries AS b USING (
        ciudad_municipio, sexo, edad_anios,
        fecha_inicio_sintomas, fecha_notificacion, fecha_diagnostico
    )
    WHERE one <> other
),
reach(id_de_caso, origin) AS (
    SELECT one, one FROM links
    UNION
    SELECT other, origin FROM reach JOIN links ON one = id_de_caso WHERE origin < other
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT id_de_caso, min(origin) AS cluster_id FROM reach GROUP BY ALL)
