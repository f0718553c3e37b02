-- Every archived message with its address, its arrival time and the 19 event fields.
WITH documents AS MATERIALIZED {{json_payloads}},
typed AS (
    SELECT *, [
        CASE WHEN json_type(body -> name) LIKE '%BIGINT' THEN try_cast(body ->> name AS INTEGER) END
        FOR name IN ['edad', 'unidad_medida', 'cod_etnia']
    ] AS integers
    FROM documents
)
SELECT
    topic_partition,
    topic_offset,
    arrived_at,
    body ->> 'fecha_reporte_web' AS fecha_reporte_web,
    body ->> 'id_de_caso' AS id_de_caso,
    body ->> 'fecha_de_notificaci_n' AS fecha_de_notificaci_n,
    body ->> 'departamento_nom' AS departamento_nom,
    body ->> 'ciudad_municipio_nom' AS ciudad_municipio_nom,
    integers[1] AS edad,
    integers[2] AS unidad_medida,
    body ->> 'sexo' AS sexo,
    body ->> 'fuente_tipo_contagio' AS fuente_tipo_contagio,
    body ->> 'ubicacion' AS ubicacion,
    body ->> 'estado' AS estado,
    body ->> 'recuperado' AS recuperado,
    body ->> 'fecha_inicio_sintomas' AS fecha_inicio_sintomas,
    body ->> 'fecha_diagnostico' AS fecha_diagnostico,
    body ->> 'fecha_muerte' AS fecha_muerte,
    body ->> 'fecha_recuperado' AS fecha_recuperado,
    body ->> 'tipo_recuperacion' AS tipo_recuperacion,
    integers[3] AS cod_etnia,
    body ->> 'grupo_etnico' AS grupo_etnico
FROM typed
